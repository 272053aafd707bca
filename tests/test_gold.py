"""Test edge cases in the profit and loss (P&L) tables and the reports built from them."""

import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from caskledger.functions.dates import Period
from caskledger.functions.money import divide_to_cents
from caskledger.plans import gold, inputs, reports, silver
from caskledger.storage.layer import Layer
from caskledger.storage.outputs import SUPERSEDED, OutputFolder
from tests.support import table, values, write_tables


def pnl(spark, sales: list[dict], purchases: list[dict] = ()):
    purchases_df = table(spark, "purchases", *purchases)
    sales_df = silver.valid_sales(table(spark, "retail_sales", *sales))
    return gold.product_pnl(
        sales_df, silver.valid_purchases(purchases_df), silver.vendors(purchases_df)
    )


def test_division_rounds_correctly_at_half_cent_boundaries(spark):
    rng = random.Random(3)
    pairs = []
    for _ in range(300):
        divisor = rng.choice([-1, 1]) * rng.randint(1, 10**12) * 2
        midpoint = Decimal(divisor * (2 * rng.randint(-(10**4), 10**4) + 1)) / 200
        pairs += [
            (midpoint + Decimal(offset) / 10**4, Decimal(divisor))
            for offset in (-1, 0, 1)
        ]
    df = spark.createDataFrame(pairs, "n decimal(32,4), d decimal(28,2)")
    for n, d, actual in df.withColumn(
        "q", divide_to_cents(F.col("n"), F.col("d"))
    ).collect():
        cents = Fraction(n) / Fraction(d) * 100
        assert actual * 100 == int(cents + Fraction(1 if cents > 0 else -1, 2))


def test_brand_margin_is_rounded_once(spark):
    products_df = pnl(
        spark, [{"sales_dollars": "823620.15"}], [{"dollars": "471234.39"}]
    )
    assert values(gold.brand_pnl(products_df), "gross_profit", "gross_margin_pct") == [
        (Decimal("352385.76"), Decimal("42.78"))
    ]


def test_mean_price_is_rounded_once(spark):
    sales = [{"sales_price": "0.01"}] * 10_000 + [{"sales_price": "0"}] * 10_001
    assert values(pnl(spark, sales), "avg_sales_price") == [(0,)]


def test_null_tax_yields_null_profit_and_missing_cost_defaults_to_zero(spark):
    sales = [
        {"brand": 1, "excise_tax": None},
        {"brand": 2},
        {"brand": 3, "sales_dollars": "-1"},
    ]
    assert values(
        pnl(spark, sales), "brand", "total_cogs", "gross_profit", "gross_margin_pct"
    ) == [
        (1, 0, None, None),
        (2, 0, 10, 100),
        (3, 0, -1, 0),
    ]


def test_purchase_join_key_trims_only_spaces_from_description(spark):
    sales = [
        {"description": " Gin "},
        {"description": "Gin\t"},
        {"size": "1L "},
        {"size": None},
    ]
    products_df = pnl(spark, sales, [{}, {"size": None}, {"description": "never sold"}])
    assert values(products_df, "description", "size", "total_cogs") == [
        ("Gin", "1L", 6),
        ("Gin", "1L ", 0),
        ("Gin", None, 0),
        ("Gin\t", "1L", 0),
    ]


def test_second_vendor_name_double_counts_product_even_from_invalid_row(spark):
    purchases = [{"vendor_name": "Zed "}, {"vendor_name": "abc", "quantity": 0}]
    products_df = pnl(spark, [{}], purchases)
    assert values(products_df, "vendor_name", "total_revenue") == [
        ("Zed", 10),
        ("abc", 10),
    ]
    assert values(gold.brand_pnl(products_df), "vendor_name", "total_revenue") == [
        ("abc", 20)
    ]


def test_uses_max_vendor_number_from_purchases_with_fallback_to_sales(spark):
    sales = [
        {"vendor_no": 9},
        {"brand": 2, "vendor_no": 7},
        {"brand": 3, "vendor_no": 9},
    ]
    products_df = pnl(spark, sales, [{}, {"vendor_number": 8, "vendor_name": "Birch"}])
    assert values(products_df, "brand", "vendor_name") == [
        (1, "Birch"),
        (2, "Acme"),
        (3, "UNKNOWN"),
    ]


def test_brand_pnl_sums_rounded_profits_and_counts_distinct_descriptions(spark):
    sales = [{"size": size, "excise_tax": "0.005"} for size in ("1L", "2L", "3L")]
    assert values(
        gold.brand_pnl(pnl(spark, sales)), "gross_profit", "distinct_skus"
    ) == [(30, 1)]


def test_brand_vendor_name_respects_collation(spark):
    products_df = pnl(spark, [{}], [{"vendor_name": "Zed"}, {"vendor_name": "abc"}])
    assert gold.brand_pnl(products_df).first().vendor_name == "abc"
    assert gold.brand_pnl(products_df, collation="UNICODE").first().vendor_name == "Zed"


def test_dim_date_uses_iso_weeks_and_sunday_based_weekdays(spark):
    days = values(silver.dim_date(spark))
    assert len(days) == 366
    assert days[0] == (date(2016, 1, 1), 2016, 1, 1, 53, 5)
    assert days[2] == (date(2016, 1, 3), 2016, 1, 1, 53, 0)
    assert silver.dim_date(spark, Period.year(2017)).count() == 365


def test_reports_apply_min_volume_limit_and_tiebreaker(spark):
    sales = [{"brand": brand, "sales_quantity": 100} for brand in (None, 2, 1)]
    products_df = pnl(spark, [*sales, {"brand": 0, "sales_quantity": 99}])

    def get_ranked_brands(**overrides) -> list:
        ranked_df = reports.TOP_PRODUCTS_PROFIT.run(
            products_df, reports.Thresholds(**overrides)
        )
        return [row.brand for row in ranked_df.collect()]

    assert get_ranked_brands() == [1, 2, None]
    assert get_ranked_brands(product_units=99, top=2) == [0, 1]


@pytest.fixture(scope="module")
def gold_layer(spark, tmp_path_factory) -> Layer:
    descriptions = [None, "", "NA", ' a "b",\nc\\', "Gin\t"]
    sales = [
        {"description": description, "sales_quantity": 200}
        for description in descriptions
    ]
    return inputs.build_gold_layer(
        spark, write_tables(tmp_path_factory.mktemp("in"), retail_sales=sales)
    )


@pytest.fixture
def folder(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path))


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_exported_reports_match_their_views_even_when_empty(
    gold_layer, folder, file_format
):
    assert reports.export(gold_layer.snapshot(), folder, file_format) == []
    assert folder.read("drop_brands").isEmpty()
    for report in reports.REPORTS:
        assert folder.read(report.name).columns == list(report.grain.columns)
        assert (
            folder.read(report.name).collect() == gold_layer.read(report.name).collect()
        )


def test_failed_report_writes_error_row_without_affecting_others(
    gold_layer, folder, caplog
):
    reports.export(gold_layer.snapshot(), folder)
    incomplete_snapshot = gold_layer.snapshot()
    del incomplete_snapshot.tables["brand_pnl"]

    failed = reports.export(incomplete_snapshot, folder)

    assert [report.grain for report in failed] == [reports.BRANDS] * 3
    assert all(f"report '{report.title}' failed" in caplog.text for report in failed)
    status_df = reports.export_status(folder)
    assert values(status_df, "status", "row_count", "column_count") == [
        *[("error", 1, 1)] * 3,
        ("ok", 0, 9),
        *[("ok", 5, 9)] * 2,
    ]
    assert "brand_pnl" in folder.read("drop_brands").first().error


def test_external_reader_sees_only_latest_export(gold_layer, folder, tmp_path):
    def export_and_get_shape(snapshot, **options) -> tuple[int, int]:
        reports.export(snapshot, folder, **options)
        return pq.read_table(tmp_path / "top_products_profit").shape

    incomplete_snapshot = gold_layer.snapshot()
    del incomplete_snapshot.tables["product_pnl"]
    assert (
        export_and_get_shape(gold_layer.snapshot())
        == export_and_get_shape(gold_layer.snapshot())
        == (5, 9)
    )
    assert export_and_get_shape(incomplete_snapshot) == (1, 1)
    assert export_and_get_shape(
        gold_layer.snapshot(), thresholds=reports.Thresholds(top=2)
    ) == (2, 9)
    assert len(list((tmp_path / SUPERSEDED).glob("top_products_profit-*"))) == 3
