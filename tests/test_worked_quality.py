"""Test the data quality checks against hand-calculated results and gold-layer invariants."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from caskledger.analytics.queries import unsold_purchases
from caskledger.plans.queries import brand_pnl
from caskledger.quality import queries
from tests.support import values


def test_rejected_row_gets_first_matching_reason(worked):
    rejects_df = worked(
        queries.silver_rejects,
        retail_sales=[
            {},
            {"sales_dollars": None, "sales_quantity": 0},
            {"sales_quantity": None},
        ],
        purchases=[{"dollars": "-1"}, {"quantity": 0}, {"quantity": -2}],
    )
    assert values(rejects_df, "source", "reason") == [
        ("purchases", "negative_quantity"),
        ("purchases", "zero_quantity"),
        ("retail_sales", "null_dollars"),
        ("retail_sales", "null_quantity"),
    ]


def test_amounts_reconcile_from_bronze_to_gold(worked):
    reconciliation_df = worked(
        queries.layer_reconciliation,
        retail_sales=[{}, {"sales_quantity": 0, "sales_dollars": "3"}],
        purchases=[{}, {"size": "unsold", "dollars": "20", "vendor_name": "Acme Ltd"}],
    )
    assert values(reconciliation_df) == [
        ("cogs", 1, 26, 0, 26, 20, 6, 12),
        ("revenue", 1, 13, 3, 10, 0, 10, 20),
    ]


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_reconciliation_matches_gold_and_excludes_unsold_purchases(
    spark, folders, tables
):
    reconciliation_rows = queries.layer_reconciliation(spark, folders[tables]).collect()
    pnl_by_brand = {
        row.brand: row for row in brand_pnl(spark, folders[tables]).collect()
    }
    for row in reconciliation_rows:
        gold = (
            pnl_by_brand[row.brand][f"total_{row.measure}"]
            if row.brand in pnl_by_brand
            else 0
        )
        assert (
            row.bronze_total - row.filtered_out - row.left_out + row.counted_again
            == gold
        )
    unsold_cogs_df = unsold_purchases(spark, folders[tables]).agg(F.sum("total_cogs"))
    assert values(unsold_cogs_df) == [
        (sum(row.left_out for row in reconciliation_rows),)
    ]


def test_pnl_distortions_lists_every_issue_per_product(worked):
    untaxed = {"excise_tax": None}
    issues_df = worked(
        queries.pnl_distortions,
        retail_sales=[{}, untaxed, untaxed | {"size": None, "vendor_no": 8}],
        purchases=[{}, {"size": None, "vendor_name": "Acme Ltd"}],
    )
    null_size_issues = ("no_purchases", "no_tax", "null_key", "unknown_vendor")
    assert values(issues_df, "size", "issue", "pnl_rows", "total_revenue") == [
        ("1L", "partial_tax", 2, 20),
        ("1L", "several_vendor_names", 2, 20),
        *((None, issue, 1, 10) for issue in null_size_issues),
    ]


def test_null_foreign_key_is_orphan_even_if_dimension_has_null_key(worked):
    orphans_df = worked(
        queries.orphan_keys,
        retail_sales=[
            {},
            {"store": None, "sales_date": "2017-01-01"},
            {"vendor_no": -8},
        ],
        purchases=[{"brand": 2}, {"brand": 2}],
        beg_inventory=[{}, {"store": None}],
        purchase_prices=[{}],
    )
    assert values(orphans_df) == [
        ("fact_purchases", "dim_product", "2", 2, 12),
        ("fact_sales", "dim_date", "2017-01-01", 1, 10),
        ("fact_sales", "dim_store", None, 1, 10),
        ("fact_sales", "dim_vendor", "-8", 1, 10),
    ]


def test_duplicates_within_load_are_counted_separately_from_resent_rows(worked):
    resent = {"load_date": "2016-04-01"}
    df = worked(
        queries.resent_rows,
        retail_sales=[{}, {}, resent, resent, resent | {"size": None}],
    )
    assert values(df.drop("source")) == [
        (date(2016, 3, 8), 2, 1, 1, 0, 0),
        (date(2016, 4, 1), 3, 1, 0, 2, 20),
    ]


def test_vendors_are_grouped_transitively_by_normalized_name(worked):
    names = [
        (3, "É. Vin"),
        (2, "é vin"),
        (2, "Acme"),
        (1, "ACME,"),
        (4, " ."),
        (5, " ."),
    ]
    purchases = [
        {"vendor_number": number, "vendor_name": name} for number, name in names
    ]
    assert values(worked(queries.vendor_identity_groups, purchases=purchases)) == [
        (1, 1, 1, 3),
        (2, 2, 1, 3),
        (3, 1, 1, 3),
        (4, 0, 4, 1),
        (5, 0, 5, 1),
    ]
