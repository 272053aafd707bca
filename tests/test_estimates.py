"""Validate approximate queries against exact results and brute-force references."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from caskledger.analytics import queries as analytics
from caskledger.crosscheck import build_statement
from caskledger.quality import queries as quality
from tests.support import assert_same_rows, connect_duckdb, edit_distance

SALES = f"({build_statement('valid_sales')})"


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, folders) -> str:
    return folders[request.param]


def test_active_stock_is_within_five_percent(spark, folder):
    exact = connect_duckdb(folder).sql(f"""
        SELECT vendor_no, month, count(*), count(DISTINCT inventory_id)
        FROM (
            SELECT vendor_no, date_trunc('month', sales_date)::DATE AS month, inventory_id
            FROM {SALES}
        )
        WHERE COLUMNS(*) IS NOT NULL
        GROUP BY vendor_no, ROLLUP (month)
    """).fetchall()
    estimates = analytics.approx_active_stock(spark, folder).collect()

    assert_same_rows([row[:3] for row in estimates], [row[:3] for row in exact])
    distinct_counts = {row[:2]: row[3] for row in exact}
    for row in estimates:
        assert row.active_ids == pytest.approx(distinct_counts[row[:2]], rel=0.05)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    amounts_sql = f"SELECT brand, list(sales_dollars ORDER BY sales_dollars) FROM {SALES} GROUP BY ALL"
    amounts_by_brand = dict(connect_duckdb(folder).sql(amounts_sql).fetchall())
    rows = analytics.approx_sale_quantiles(spark, folder).collect()

    assert_same_rows(
        [row[:2] for row in rows],
        [(b, len(amounts)) for b, amounts in amounts_by_brand.items()],
    )
    for brand, row_count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in amounts_by_brand[brand]
            assert (
                bisect_left(amounts_by_brand[brand], estimate) / row_count
                <= quantile + 0.005
            )
            assert (
                bisect_right(amounts_by_brand[brand], estimate) / row_count
                >= quantile - 0.005
            )


def test_audit_sample_is_a_stratified_subset_whose_weights_estimate_totals(
    spark, folder
):
    connection = connect_duckdb(folder)
    columns = "store, inventory_id, sales_date, sales_quantity, sales_dollars"
    population = connection.sql(f"SELECT {columns} FROM {SALES}").fetchall()
    [(variance,)] = connection.sql(f"""
        SELECT coalesce(sum(n * (n - least(n, 25)) * spread / least(n, 25)), 0)
        FROM (SELECT count(*) AS n, var_samp(sales_dollars) AS spread FROM {SALES} GROUP BY store)
    """).fetchall()
    sample = analytics.audit_sample(spark, folder).collect()

    store_counts = Counter(sale[0] for sale in population)
    assert Counter(row[:5] for row in sample) <= Counter(population)
    assert Counter(row.store for row in sample) == {
        s: min(n, 25) for s, n in store_counts.items()
    }
    assert all(row.store_rows == store_counts[row.store] for row in sample)
    assert sum(row.weight for row in sample) == pytest.approx(len(population))
    estimate = sum(row.weight * float(row.sales_dollars) for row in sample)
    assert (
        abs(estimate - float(sum(sale[4] for sale in population))) <= 5 * variance**0.5
    )


def test_product_match_candidates_equal_brute_force(spark, folder):
    def fetch_products(query_name: str, amount_col: str) -> list[tuple]:
        sql = f"SELECT brand, description, size, {amount_col} FROM ({build_statement(query_name)})"
        return (
            connect_duckdb(folder)
            .sql(f"{sql} WHERE brand NOTNULL AND description NOTNULL")
            .fetchall()
        )

    def make_label(description: str, size: str | None) -> str:
        return f"{description} {size or ''}".lower()

    purchased = fetch_products("product_purchase_totals", "spend")
    expected = []
    for brand, description, size, _ in fetch_products(
        "product_sales_totals", "revenue"
    ):
        candidates = [
            (
                edit_distance(make_label(description, size), make_label(d, s)),
                -spend,
                d,
                s is None,
                s,
            )
            for b, d, s, spend in purchased
            if b == brand
        ]
        has_exact_match = size is not None and any(
            row[:3] == (brand, description, size) for row in purchased
        )
        if candidates and not has_exact_match and (best := min(candidates))[0] <= 3:
            expected.append((brand, description, size, best[2], best[4], best[0]))

    assert_same_rows(
        quality.product_match_candidates(spark, folder).collect(), expected
    )
