"""Compare Spark query results with their reference SQL on DuckDB."""

from pathlib import Path

import pytest

from caskledger import catalog
from caskledger.crosscheck import build_statement
from caskledger.plans import queries as plans
from caskledger.plans.reports import REPORTS
from tests.support import assert_same_rows, connect_duckdb, write_tables

SQL_NAMES = {path.stem for path in Path(catalog.__file__).parent.rglob("*.sql")}
QUERIES = {name: query for name, query in catalog.QUERIES.items() if name in SQL_NAMES}
ORDERED_QUERIES = {report.name for report in REPORTS}


def assert_matches_sql(spark, name: str, folder: str) -> None:
    result_df = QUERIES[name](spark, folder)
    expected = connect_duckdb(folder).sql(build_statement(name))
    assert result_df.columns == expected.columns
    if name in ORDERED_QUERIES:
        assert list(map(tuple, result_df.collect())) == expected.fetchall()
    else:
        assert_same_rows(result_df.collect(), expected.fetchall())


@pytest.mark.parametrize(
    "name",
    [
        "fact_inventory",
        "fifo_cost_of_sales",
        "landed_cost",
        "sale_cost_as_of",
        "moving_average_cost",
        "stockout_spells",
        "resent_rows",
        "product_abc_classes",
        "dim_product",
    ],
)
def test_splitting_hot_keys_does_not_change_results(spark, folders, as_if_large, name):
    assert_matches_sql(spark, name, folders["awkward"])


def test_resent_row_counts_match_sql_on_skewed_feeds(spark, tmp_path, as_if_large):
    rows = (
        [{}] * 30
        + [{"load_date": "2016-05-01"}] * 20
        + [{"brand": None}, {"store": None}]
    )
    assert_matches_sql(
        spark, "resent_rows", write_tables(tmp_path, retail_sales=rows, purchases=rows)
    )


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("query", [plans.fact_sales, plans.fact_purchases])
def test_fact_table_matches_sql_and_has_consecutive_surrogate_keys(
    spark, folders, query, tables
):
    actual = query(spark, folders[tables]).collect()
    expected = (
        connect_duckdb(folders[tables])
        .sql(build_statement(f"{query.__name__}_lines"))
        .fetchall()
    )
    assert_same_rows([row[1:] for row in actual], expected)
    assert sorted(row[0] for row in actual) == list(range(1, len(expected) + 1))
