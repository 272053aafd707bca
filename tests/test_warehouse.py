"""Tests for the incrementally loaded warehouse."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caskledger.errors import PublishError, TableError
from caskledger.functions.dates import Period
from caskledger.incremental.warehouse import Warehouse
from caskledger.plans import steps
from caskledger.schemas import DAILY_FEEDS, FEED_SCHEMAS
from caskledger.sources.tables import read_feeds
from caskledger.storage.layer import Layer
from tests.support import final_plan, table, values

APRIL = Period(date(2016, 4, 1), date(2016, 4, 30))
IN_APRIL = {"load_date": "2016-04-30"}


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse.at(spark, str(tmp_path / "ware house"))


@pytest.fixture
def monthly_writes(monkeypatch) -> dict[str, str]:
    """Capture the query plan of the latest write to each month-partitioned table."""
    plans, write_files = {}, Layer.write_files

    def spy_write_files(layer, name, rows, path, file_format, partition_by) -> None:
        if partition_by and partition_by.endswith("month"):
            plans[name] = final_plan(rows)
        write_files(layer, name, rows, path, file_format, partition_by)

    monkeypatch.setattr(Layer, "write_files", spy_write_files)
    return plans


def load(warehouse: Warehouse, name: str, **rows: list[dict]) -> None:
    spark = warehouse.bronze.spark
    warehouse.apply_load(name, {feed: table(spark, feed, *rows[feed]) for feed in rows})


def probed_tables(probes: list[list[str]]) -> list[str]:
    return sorted(
        name for files in probes for name in re.findall(r"(\w+)/written=", files[0])
    )


def test_all_tables_match_full_refresh_after_two_loads(
    spark, folders, warehouse, tmp_path
):
    feeds = read_feeds(spark, folders["awkward"])
    in_first_load = F.dayofyear("load_date") % 2 == 0
    warehouse.apply_load(
        "first",
        feeds | {name: feeds[name].filter(in_first_load) for name in DAILY_FEEDS},
    )
    for _ in range(2):
        warehouse.apply_load(
            "second", {name: feeds[name].filter(~in_first_load) for name in DAILY_FEEDS}
        )

    refreshed = Warehouse.at(spark, str(tmp_path / "refreshed"))
    steps.transform(feeds, refreshed.silver, refreshed.gold)
    surrogate_keys = (
        "sale_id",
        "purchase_id",
        "vendor_key",
        "store_key",
        "product_key",
    )
    for layer, reference in (
        (warehouse.silver, refreshed.silver),
        (warehouse.gold, refreshed.gold),
    ):
        for name in [*reference.snapshot().tables, *reference.snapshot().views]:
            expected_df = reference.read(name).drop(*surrogate_keys)
            assert values(layer.read(name), *expected_df.columns) == values(expected_df)
            for key in set(surrogate_keys) & set(layer.read(name).columns):
                assert values(layer.read(name), key) == values(
                    reference.read(name), key
                )


def test_loads_and_withdrawals_preserve_other_partitions_and_surrogate_keys(warehouse):
    def get_sales() -> list[tuple]:
        return values(warehouse.silver.read("fact_sales"), "sale_id", "brand")

    def get_profits() -> list[tuple]:
        return values(
            warehouse.gold.read("product_pnl"), "brand", "vendor_name", "gross_profit"
        )

    load(warehouse, "march", retail_sales=[{}], purchases=[{}])
    (march_path,) = warehouse.silver.snapshot().paths("fact_sales")
    bad_sales = [
        IN_APRIL | {"brand": 2, "sales_date": day} for day in ("2016-04-02", None)
    ]
    renamed_vendor_row = IN_APRIL | {"brand": 3, "vendor_name": "Acme Ltd"}
    load(warehouse, "april", retail_sales=bad_sales, purchases=[renamed_vendor_row])
    assert get_profits() == [
        (1, "Acme", 4),
        (1, "Acme Ltd", 4),
        (2, "Acme", 20),
        (2, "Acme Ltd", 20),
    ]

    warehouse.withdraw(APRIL)
    assert (get_sales(), get_profits()) == ([(1, 1)], [(1, "Acme", 4)])
    assert warehouse.silver.snapshot().paths("fact_sales") == [march_path]
    deleted_counts = {"retail_sales": 2, "purchases": 1, "invoice_purchases": 0}
    assert warehouse.journal()[-1] == {
        "withdrawn": ["2016-04-01", "2016-04-30"],
        "rows": deleted_counts,
    }
    warehouse.withdraw(APRIL)
    assert warehouse.bronze.version() == warehouse.gold.version() == 3

    load(
        warehouse,
        "april again",
        retail_sales=[IN_APRIL],
        purchases=[renamed_vendor_row],
    )
    assert get_sales() == [(1, 1), (4, 1)]
    assert values(warehouse.silver.read("dim_vendor"), "vendor_key") == [(1,), (3,)]
    assert get_profits() == [(1, "Acme", 14), (1, "Acme Ltd", 14)]


def test_withdrawal_rewrites_affected_partitions_and_keeps_remaining_rows(warehouse):
    sales = [{"sales_date": day} for day in ("2016-02-02", "2016-03-02", None)]
    load(warehouse, "march", retail_sales=sales)
    paths_before = set(warehouse.silver.snapshot().paths("fact_sales"))
    load(warehouse, "april", retail_sales=[IN_APRIL | sale for sale in sales[1:]])

    warehouse.withdraw(APRIL)
    assert values(warehouse.silver.read("fact_sales"), "sale_id") == [(1,), (2,), (3,)]
    unchanged_paths = paths_before.intersection(
        warehouse.silver.snapshot().paths("fact_sales")
    )
    assert [path.rpartition("=")[2] for path in unchanged_paths] == ["2016-02-01"]


@pytest.mark.parametrize("broken", ["bronze", "silver", "gold"])
def test_load_can_be_retried_after_failure_in_any_layer(warehouse, monkeypatch, broken):
    def raise_disk_full(*_) -> None:
        raise OSError("no space left")

    with monkeypatch.context() as patch, pytest.raises(PublishError, match=broken):
        patch.setattr(getattr(warehouse, broken), "write_files", raise_disk_full)
        load(warehouse, "monday", retail_sales=[{}])
    assert getattr(warehouse, broken).version() == 0

    load(warehouse, "monday", retail_sales=[{}])
    assert values(warehouse.gold.read("brand_pnl"), "total_revenue") == [(10,)]


def test_load_rejects_bronze_built_by_full_refresh(spark, warehouse):
    with warehouse.bronze.publish() as draft:
        draft.replace("retail_sales", table(spark, "retail_sales", {}))
    with pytest.raises(TableError, match="not built from named loads"):
        load(warehouse, "monday", retail_sales=[{}])


def test_load_probes_stored_rows_only_for_skew_and_fact_keys(warehouse, probes):
    load(warehouse, "monday", **dict.fromkeys(FEED_SCHEMAS, [{}, {}]))
    assert probed_tables(probes) == ["end_inventory", "purchases", "retail_sales"]
    assert warehouse.journal() == [
        {"load": "monday", "rows": dict.fromkeys(FEED_SCHEMAS, 2)}
    ]


def test_nulls_duplicates_and_empty_loads_are_counted_without_key_gaps(warehouse):
    null_row = dict.fromkeys(FEED_SCHEMAS["retail_sales"].names)
    null_date = {"sales_date": None}
    loads = [
        [{}, {}, null_row, null_date | {"load_date": None}],
        [],
        [null_row],
        [null_date],
    ]
    for i, sales in enumerate(loads):
        load(warehouse, str(i), retail_sales=sales)

    first_counts, *later_counts = (entry["rows"] for entry in warehouse.journal())
    assert first_counts == dict.fromkeys(FEED_SCHEMAS, 0) | {"retail_sales": 4}
    assert later_counts == [{"retail_sales": count} for count in (0, 1, 1)]
    assert values(warehouse.silver.read("fact_sales"), "sale_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert values(warehouse.gold.read("product_pnl"), "total_revenue") == [(40,)]


def test_load_writes_monthly_partitions_without_shuffle(warehouse, monthly_writes):
    load(warehouse, "spring", retail_sales=[{}, IN_APRIL], purchases=[{}, IN_APRIL])
    assert monthly_writes.keys() == {*DAILY_FEEDS, "fact_sales", "fact_purchases"}
    assert not re.search("Exchange|Sort", "".join(monthly_writes.values()))


def test_withdrawal_rewrites_monthly_partitions_without_shuffle(
    warehouse, monthly_writes
):
    records = [{"load_date": "2016-04-01"}, IN_APRIL]
    load(warehouse, "april", retail_sales=records, purchases=records)
    monthly_writes.clear()
    warehouse.withdraw(Period(APRIL.last, APRIL.last))
    assert monthly_writes.keys() == {
        "retail_sales",
        "purchases",
        "fact_sales",
        "fact_purchases",
    }
    assert not re.search("Exchange|Sort", "".join(monthly_writes.values()))
    assert values(warehouse.gold.read("product_pnl"), "gross_profit") == [(4,)]


def test_withdrawal_probes_each_table_once_and_pushes_down_rewrite_filter(
    warehouse, probes, monkeypatch, configure
):
    plans, write_files = [], Layer.write_files

    def spy_write_files(layer, name, rows, path, file_format, partition_by) -> None:
        if partition_by and partition_by.endswith("month"):
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write_files(layer, name, rows, path, file_format, partition_by)

    load(warehouse, "spring", **dict.fromkeys(DAILY_FEEDS, [{}, IN_APRIL]))
    probes.clear()
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    monkeypatch.setattr(Layer, "write_files", spy_write_files)
    warehouse.withdraw(APRIL)

    expected_tables = [*DAILY_FEEDS, "fact_sales", "fact_purchases", "dim_vendor"]
    assert probed_tables(probes) == sorted(expected_tables)
    filters = [re.search(r"PushedFilters: \[(.*?)\]", plan)[1] for plan in plans]
    assert len(filters) == 5 and all(
        "LessThan(load_date,2016-04-01)" in text for text in filters
    )


def test_withdrawal_counts_duplicates_and_keeps_rows_with_null_load_date(warehouse):
    null_vendor = {"vendor_number": None, "vendor_name": None}
    null_date = {"load_date": None}
    bad_row = IN_APRIL | {"vendor_name": None, "receiving_date": None}
    purchases = [
        null_vendor | null_date,
        null_vendor | IN_APRIL,
        bad_row,
        bad_row,
        IN_APRIL | {"quantity": 0},
    ]
    load(
        warehouse,
        "april",
        retail_sales=[null_date, IN_APRIL, IN_APRIL],
        purchases=purchases,
    )

    warehouse.withdraw(Period(date(2016, 4, 15), date(2016, 5, 15)))
    deleted_counts = {"retail_sales": 2, "purchases": 4, "invoice_purchases": 0}
    assert warehouse.journal()[-1]["rows"] == deleted_counts
    (withdrawal,) = warehouse.silver.snapshot().marks["withdrawals"]
    assert withdrawal["rows"] == {"fact_sales": 2, "fact_purchases": 3, "dim_vendor": 2}
    assert values(warehouse.silver.read("dim_vendor")) == [(1, None, None)]
    assert values(warehouse.gold.read("product_pnl"), "gross_profit") == [(4,)]


@pytest.mark.parametrize("purchases", [[], [IN_APRIL]])
def test_withdrawal_can_delete_all_rows(warehouse, purchases):
    load(warehouse, "april", retail_sales=[IN_APRIL], purchases=purchases)
    warehouse.withdraw(APRIL)
    (withdrawal,) = warehouse.silver.snapshot().marks["withdrawals"]
    assert withdrawal["rows"]["dim_vendor"] == len(purchases)
    assert warehouse.silver.read("dim_vendor").isEmpty()
    assert warehouse.gold.read("product_pnl").isEmpty()


def test_withdrawal_fails_if_bronze_changes_after_scan(warehouse, monkeypatch):
    publish = warehouse.bronze.publish

    def publish_after_concurrent_commit():
        with publish() as draft:
            draft.marks["other_job"] = True
        return publish()

    load(warehouse, "april", retail_sales=[IN_APRIL])
    monkeypatch.setattr(warehouse.bronze, "publish", publish_after_concurrent_commit)
    with pytest.raises(PublishError, match="another job"):
        warehouse.withdraw(APRIL)
    assert warehouse.bronze.read("retail_sales").count() == 1


def test_load_shuffles_stored_product_totals_only_once(warehouse, monkeypatch):
    plans = {}
    write_files = warehouse.gold.write_files

    def spy_write_files(name, rows, *args) -> None:
        plans[name] = final_plan(rows)
        write_files(name, rows, *args)

    records = [{}, {"size": None}]
    load(warehouse, "monday", retail_sales=records, purchases=records)
    monkeypatch.setattr(warehouse.gold, "write_files", spy_write_files)
    load(warehouse, "tuesday", retail_sales=records, purchases=records)

    product_plans = plans["product_totals"] + plans["product_pnl_buckets"]
    assert len(re.findall(r"\bExchange", product_plans)) == 1
    assert re.findall(r"Join \[(\w+)", product_plans) == ["vendor_number"]
    assert values(warehouse.gold.read("product_pnl"), "gross_profit") == [(8,), (20,)]


def test_load_uses_zstd_compression_in_every_layer(warehouse, tmp_path):
    load(warehouse, "monday", retail_sales=[{}], purchases=[{}])
    footers = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
