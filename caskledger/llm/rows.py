"""Helpers for processing texts in Arrow batches and joining findings back to the source rows."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from caskledger.operators.joins import broadcast_if_small
from caskledger.storage.scratch import materialize_with_metrics

ROW_KEY_TYPE = pa.struct([("doc_id", pa.int64()), ("content", pa.int64())])

_ROWS_PER_BATCH = 1000
# Size of a key with one finding, measured in narrow rows.
_ENTRY_WIDTH = 4


def row_key() -> Column:
    """Build the join key for findings. It distinguishes texts even with null or duplicate ids."""
    doc_id = F.col("doc_id").cast("long")
    content_hash = F.xxhash64("text")
    return F.struct(doc_id.alias("doc_id"), content_hash.alias("content")).alias("key")


def materialise_findings(findings: DataFrame, entry_count: Column) -> DataFrame:
    """Materialize findings and, if they have few entries, broadcast to avoid shuffling texts."""
    materialized, metrics = materialize_with_metrics(
        findings, entries=F.sum(entry_count)
    )
    return broadcast_if_small(materialized, _ENTRY_WIDTH * (metrics["entries"] or 0))


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Join findings on ``key``, nesting each document in a ``row`` struct to avoid name clashes."""
    return docs.select(row_key(), F.struct("*").alias("row")).join(findings, "key", how)


def unpack_row(joined: DataFrame, **fields: Column) -> DataFrame:
    """Expand the ``row`` struct into top-level columns, adding or replacing ``fields``."""
    row = F.col("row")
    for name, value in fields.items():
        row = row.withField(name, value)
    return joined.select(row.alias("row")).select("row.*")


def to_valid_unicode(column: str = "text") -> Column:
    """Cast a column to string, mapping null to empty and invalid UTF-8 to U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to binary, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def apply_per_row(func: Callable, return_type: pa.DataType, *columns: Column) -> Column:
    """Apply ``func`` to each row's values of ``columns`` using an Arrow UDF."""

    def apply_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array([func(*row) for row in _iter_row_values(arrays)], return_type)

    return F.arrow_udf(apply_batch, from_arrow_type(return_type))(*columns)


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], fields: dict[str, pa.DataType]
) -> DataFrame:
    """Flat-map ``func`` over each row's values, emitting its tuples in batches of bounded size."""
    schema = pa.schema(fields)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = (
            output
            for batch in batches
            for row in _iter_row_values(batch.columns)
            for output in func(*row)
        )
        for chunk in batched(output_rows, _ROWS_PER_BATCH):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=schema
            )

    return df.mapInArrow(map_batches, from_arrow_schema(schema))


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert Arrow lists of length ``width`` to a NumPy matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), width)


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudorandom number in [0, 1) that is stable across retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def _iter_row_values(arrays: Iterable[pa.Array]) -> Iterator[list]:
    return ([value.as_py() for value in row] for row in zip(*arrays))
