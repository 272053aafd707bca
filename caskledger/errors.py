"""Exceptions for job failures that an operator can act on."""


class LedgerError(RuntimeError):
    """Base class of every error raised by this package."""


class SourceError(LedgerError):
    """An input directory or file is missing, or does not match its table's schema."""


class TableError(LedgerError):
    """A stored table is missing, or rows do not match its schema."""


class PublishError(LedgerError):
    """A change to a layer failed; readers still see the previous version."""
