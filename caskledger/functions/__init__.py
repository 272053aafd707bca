"""Column expressions: exact money arithmetic, calendar helpers and CSV text handling."""
