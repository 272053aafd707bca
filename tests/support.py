"""Helpers for building small test tables and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from caskledger.schemas import FEED_SCHEMAS, table_schema

TABLES = (*FEED_SCHEMAS, "csv_lines")

# Default values for columns that a test row does not specify.
DEFAULT_VALUES = {
    "inventory_id": "1_A_1",
    "store": 1,
    "city": "Alder",
    "brand": 1,
    "description": "Gin",
    "size": "1L",
    "sales_quantity": 1,
    "sales_dollars": "10",
    "sales_price": "10",
    "sales_date": "2016-03-07",
    "classification": 1,
    "excise_tax": "0",
    "vendor_no": 7,
    "vendor_number": 7,
    "vendor_name": "Acme",
    "po_number": 70,
    "po_date": "2016-02-20",
    "receiving_date": "2016-03-01",
    "invoice_date": "2016-03-02",
    "purchase_price": "6",
    "quantity": 1,
    "dollars": "6",
    "on_hand": 0,
    "price": "10",
    "start_date": "2016-01-01",
    "end_date": "2016-12-31",
    "load_date": "2016-03-08",
}


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build a source table from partial rows, filling omitted columns from ``DEFAULT_VALUES``."""
    schema = to_arrow_schema(table_schema(name))

    def cast_value(value, arrow_type):
        if value is not None and pa.types.is_decimal(arrow_type):
            return Decimal(value)
        if isinstance(value, str) and pa.types.is_date(arrow_type):
            return date.fromisoformat(value)
        return value

    def fill_defaults(row: Mapping) -> dict:
        assert set(row) <= set(schema.names)
        return {
            f.name: cast_value(row.get(f.name, DEFAULT_VALUES.get(f.name)), f.type)
            for f in schema
        }

    return pa.Table.from_pylist([fill_defaults(row) for row in rows], schema)


def table(spark: SparkSession, name: str, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows))


def write_tables(folder: Path, **rows: Iterable[Mapping]) -> str:
    """Write all source tables as Parquet and return the folder path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def file_lines(delivery_id: int, feed: str, *lines: str) -> list[dict]:
    """Return the ``csv_lines`` rows for one file."""
    return [
        {
            "delivery_id": delivery_id,
            "feed": feed,
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(lines, 1)
    ]


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table in ``folder``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    return sorted(map(tuple, rows.select(*columns or "*").collect()), key=_sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert rows are equal as multisets, with a 1e-9 tolerance for floats only."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def final_plan(rows: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def plan_nodes_above_scan(rows: DataFrame, scan: str) -> list[str]:
    """Return the ancestor plan nodes of each file scan whose description contains ``scan``."""
    ancestors, result = [], []
    for line in rows._jdf.queryExecution().executedPlan().toString().splitlines():
        node = line.lstrip(" :+-")
        ancestors = [entry for entry in ancestors if entry[0] < len(line) - len(node)]
        if node.startswith("FileScan") and scan in node:
            result += [text for _, text in ancestors]
        ancestors.append((len(line) - len(node), node))
    assert result, f"no scan of {scan}"
    return result


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (x != y)
            )
    return row[-1]


def _values_equal(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs


def _sort_key(row: tuple) -> tuple:
    return tuple((value is None, 0 if value is None else value) for value in row)
