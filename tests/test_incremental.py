"""Tests for incrementally maintained tables."""

from datetime import date

from pyspark.sql import functions as F

from caskledger.incremental import master_data, monthly, pnl
from caskledger.incremental.loads import get_applied_loads
from caskledger.plans import gold, silver
from caskledger.sources.tables import read_feeds
from tests.support import final_plan, table, values, write_tables


def test_incremental_pnl_matches_full_refresh_after_each_load(spark, folders, layer):
    feeds = read_feeds(spark, folders["awkward"])

    def filter_feeds(condition) -> list:
        return [feeds[name].filter(condition) for name in ("retail_sales", "purchases")]

    load_no = F.pmod(F.dayofyear("load_date"), F.lit(3))
    for i in range(3):
        assert pnl.apply_load(layer, f"load {i}", *filter_feeds(load_no == i))
        assert not pnl.apply_load(layer, "load 0", *filter_feeds(load_no == 0))
        sales, purchases = filter_feeds(load_no <= i)
        expected_df = gold.product_pnl(
            silver.valid_sales(sales),
            silver.valid_purchases(purchases),
            silver.vendors(purchases),
        )
        assert values(layer.read("product_pnl")) == values(expected_df)
    assert get_applied_loads(layer) == ["load 0", "load 1", "load 2"]


def test_product_pnl_includes_early_purchases_and_late_arriving_vendor_names(
    spark, layer
):
    loads = [([], [{}]), ([{}], []), ([], [{"brand": 2, "vendor_name": "Acme Ltd"}])]
    for i, (sales, purchases) in enumerate(loads):
        feed_dfs = table(spark, "retail_sales", *sales), table(
            spark, "purchases", *purchases
        )
        pnl.apply_load(layer, str(i), *feed_dfs)
    assert values(layer.read("product_pnl"), "vendor_name", "gross_profit") == [
        ("Acme", 4),
        ("Acme Ltd", 4),
    ]


def test_late_sales_merge_is_idempotent_and_rewrites_only_affected_months(spark, layer):
    def merge_sales(load_id: str, *sales_dates: str | None) -> bool:
        sales = table(
            spark, "retail_sales", *[{"sales_date": day} for day in sales_dates]
        )
        return monthly.merge_into_summary(layer, load_id, sales)

    merge_sales("first", "2016-01-05", "2016-02-05", None)
    before = layer.snapshot()
    assert merge_sales("late", "2016-02-06", "2016-03-01", None)
    assert not merge_sales("late", "2016-02-06", "2016-03-01", None)

    after = layer.snapshot()
    (unchanged_path,) = set(before.paths(monthly.SUMMARY_TABLE)) & set(
        after.paths(monthly.SUMMARY_TABLE)
    )
    assert unchanged_path.endswith("2016-01-01")
    changes = monthly.compare_summary_versions(
        before.read(monthly.SUMMARY_TABLE), after.read(monthly.SUMMARY_TABLE)
    )
    assert values(changes) == [
        (date(2016, 1, 1), 1, 10, 1, 10, "unchanged"),
        (date(2016, 2, 1), 1, 10, 2, 20, "restated"),
        (date(2016, 3, 1), 0, 0, 1, 10, "new"),
        (None, 1, 10, 2, 20, "restated"),
    ]


def test_summary_merge_handles_extreme_sentinel_dates(spark, layer):
    rows = [{"sales_date": day} for day in ("0001-01-01", "1582-10-10", "9999-12-31")]
    for load_id in ("first", "second"):
        monthly.merge_into_summary(layer, load_id, table(spark, "retail_sales", *rows))
    assert values(layer.read(monthly.SUMMARY_TABLE), "row_count") == [(2,)] * 3


def test_month_filter_prunes_other_partitions(spark, layer, tmp_path):
    rows = [{"sales_date": day} for day in ("2016-01-05", "2017-01-05", None)]
    sales = read_feeds(spark, write_tables(tmp_path / "in", retail_sales=rows))[
        "retail_sales"
    ]
    monthly.write_partitioned_by_month(layer, silver.fact_sales(sales))
    for file in (tmp_path / "layer").rglob("*.parquet"):
        if not file.parent.name.endswith("2016-01-01"):
            file.write_text("deliberately corrupted for the test")

    january_df = layer.read("fact_sales").filter("sales_month = '2016-01-01'")

    assert values(january_df, "sales_date") == [(date(2016, 1, 5),)]
    assert "PartitionFilters: [isnotnull(sales_month" in final_plan(january_df)


def test_vendor_insert_preserves_existing_keys_and_is_null_safe(spark, layer):
    def insert_vendors(source: str, *vendors: tuple) -> None:
        df = spark.createDataFrame(
            list(vendors), "vendor_number long, vendor_name string"
        )
        master_data.insert_new_vendors(layer, df, source)

    insert_vendors("none")
    insert_vendors("first", (9, "Zed"), (None, None), (9, "Zed"))
    insert_vendors("second", (None, None), (1, "Acme"), (9, None))
    insert_vendors("again", (1, "Acme"))

    assert values(layer.read(master_data.VENDOR_TABLE)) == [
        (1, None, None, "first"),
        (2, 9, "Zed", "first"),
        (3, 1, "Acme", "second"),
        (4, 9, None, "second"),
    ]


def test_stock_count_merge_is_idempotent(spark, layer):
    opening = [
        {"inventory_id": name, "on_hand": 5, "price": "3"} for name in ("gone", "kept")
    ]
    closing = [
        {"inventory_id": "kept", "on_hand": 9, "end_date": "2016-12-30"},
        {"inventory_id": "kept", "on_hand": 2, "price": None},
        {"inventory_id": "new", "on_hand": None},
        {"inventory_id": None},
    ]
    master_data.merge_stock_count(
        layer, table(spark, "beg_inventory", *opening), "start_date"
    )
    for _ in range(2):
        master_data.merge_stock_count(
            layer, table(spark, "end_inventory", *closing), "end_date"
        )
        assert values(layer.read(master_data.STOCK_TABLE).drop("action")) == [
            ("gone", 0, 3, date(2016, 1, 1)),
            ("kept", 2, None, date(2016, 12, 31)),
            ("new", 0, 10, date(2016, 12, 31)),
        ]
