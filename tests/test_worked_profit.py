"""Test the profit and revenue analyses against hand-calculated results.

By default, a test row sells one unit for 10 without tax, or purchases one unit for 6.
"""

from datetime import date
from decimal import Decimal

from caskledger.analytics import queries
from caskledger.functions.dates import Period
from tests.support import values


def test_store_pnl_deduplicates_stores_across_city_spellings(worked):
    stores_df = worked(
        queries.store_pnl,
        retail_sales=[
            {"excise_tax": "1"},
            {"excise_tax": None},
            {"sales_quantity": -1},
        ],
        purchases=[{}, {"store": None}],
        beg_inventory=[{"city": "ALDER"}, {"city": " Alder "}, {"store": None}],
    )
    assert values(stores_df) == [
        (1, "Alder", 20, 6, 1, 13, 65, 2),
        (None, None, 0, 6, 0, -6, 0, 0),
    ]


def test_vendor_pnl_deducts_freight_and_keeps_one_name_per_vendor(worked):
    vendors_df = worked(
        queries.vendor_pnl,
        retail_sales=[{}, {"vendor_no": 8}],
        purchases=[{}, {"vendor_name": "Acme Ltd ", "quantity": 0}],
        invoice_purchases=[{"freight": "1"}, {"freight": "1"}, {}],
    )
    assert values(vendors_df) == [
        (7, "Acme Ltd", 10, 6, 0, 2, 2, 20),
        (8, "UNKNOWN", 10, 0, 0, 0, 10, 100),
    ]


def test_ytd_profit_resets_each_year_and_missing_month_counts_as_zero(worked):
    sales_dates = ("2015-12-31", "2016-01-01", "2016-01-31", "2016-03-07", None)
    monthly_df = worked(
        queries.monthly_brand_pnl,
        retail_sales=[{"sales_date": day} for day in sales_dates],
        purchases=[{}],
    )
    assert values(
        monthly_df, "month", "gross_profit", "ytd_profit", "revenue_change"
    ) == [
        (date(2015, 12, 1), 10, 10, 10),
        (date(2016, 1, 1), 20, 20, 10),
        (date(2016, 3, 1), 4, 24, 10),
    ]


def test_top_products_per_store_deducts_only_same_store_purchases(worked):
    top_products_df = worked(
        queries.top_products_per_store,
        retail_sales=[{}, {"brand": None}, {"brand": 2}, {"brand": 3}, {"store": None}],
        purchases=[
            {},
            {"brand": None},
            {"brand": 2, "store": 2},
            {"brand": 3, "dollars": "10"},
        ],
    )
    ranked_rows = values(top_products_df, "position", "brand", "gross_profit")
    assert ranked_rows == [(1, 2, 10), (2, None, 10), (3, 1, 4)]


def test_sold_unit_margin_flags_overstock_losses(worked):
    margins_df = worked(
        queries.sold_unit_margin,
        retail_sales=[{}, {"brand": 2}, {"brand": 3}],
        purchases=[{}, {"quantity": 2, "dollars": "14"}, {"brand": 2, "dollars": "11"}],
    )
    assert values(margins_df, "brand", "cost_of_sales", "profit", "overstock_loss") == [
        (1, Decimal("6.67"), Decimal("3.33"), True),
        (2, 11, -1, False),
        (3, None, None, False),
    ]


def test_purchases_with_null_key_or_only_returns_are_unsold(worked):
    unsold_df = worked(
        queries.unsold_purchases,
        retail_sales=[
            {"description": " Gin "},
            {"size": None},
            {"brand": 2, "sales_quantity": -1},
        ],
        purchases=[
            {},
            {"size": None},
            {"brand": 2},
            {"brand": 2, "purchase_price": "7"},
        ],
    )
    assert values(unsold_df, "brand", "size", "total_cogs", "avg_purchase_price") == [
        (1, None, 6, 6),
        (2, "1L", 12, Decimal("6.5")),
    ]


def test_revenue_ties_share_abc_class_and_thresholds_are_exact(worked):
    revenues = ("80", "7.5", "7.5", "5", "-3")
    sales = [
        {"brand": brand, "sales_dollars": amount}
        for brand, amount in enumerate(revenues)
    ]
    classes_df = worked(queries.product_abc_classes, retail_sales=sales)
    assert values(classes_df, "revenue_rank", "revenue_above", "abc_class") == [
        (1, 0, "A"),
        (2, 80, "B"),
        (2, 80, "B"),
        (4, 95, "C"),
    ]


def test_revenue_bridge_separates_volume_price_new_and_lost_revenue(worked):
    q2_sale = {"sales_date": "2016-04-01"}
    sales = [
        {"sales_quantity": 2, "sales_dollars": "20"},
        q2_sale | {"sales_quantity": 3, "sales_dollars": "36"},
        {"size": "old", "sales_dollars": "5"},
        q2_sale | {"size": None, "sales_dollars": "7"},
    ]
    assert values(worked(queries.revenue_bridge, retail_sales=sales).drop("brand")) == [
        (date(2016, 1, 1), 0, 25, 0, 0, 25, 0),
        (date(2016, 4, 1), 25, 43, 10, 6, 7, 5),
        (date(2016, 7, 1), 43, 0, 0, 0, 0, 43),
    ]


def test_sales_cube_distinguishes_subtotals_from_null_values(worked):
    sales = [{}, {"brand": 2}, {"store": 2, "sales_date": "2017-01-01"}]
    cube_df = worked(
        queries.sales_cube, retail_sales=sales, beg_inventory=[{}, {"city": "ALDER"}]
    )
    assert values(cube_df.filter("rolled_up IN (1, 7)")) == [
        (1, "Alder", 1, None, 2, 2, 20, 2),
        (1, None, None, None, 1, 1, 10, 1),
        (7, None, None, None, 3, 3, 30, 2),
    ]
    assert values(cube_df.groupBy("rolled_up").sum("revenue")) == [
        (n, 30) for n in range(8)
    ]


def test_trailing_totals_count_calendar_days(worked):
    sales = [
        {"sales_date": "2016-01-01"},
        {"sales_date": "2016-01-08", "sales_dollars": "3"},
    ]
    daily_rows = values(
        worked(queries.store_daily_trend, retail_sales=sales).drop("store")
    )
    assert len(daily_rows) == 366
    assert [daily_rows[index][1:] for index in (6, 7, 27, 28)] == [
        (0, 10, 10, 10, None),
        (3, 3, 13, 13, -7),
        (0, 0, 13, 13, 0),
        (0, 0, 3, 13, 0),
    ]


def test_2017_sales_calendar_starts_in_last_iso_week_of_previous_year(worked):
    sales = [{"sales_date": "2017-01-01"}, {}]
    daily_rows = values(
        worked(queries.sales_calendar, Period.year(2017), retail_sales=sales)
    )
    assert len(daily_rows) == 365
    assert daily_rows[:2] == [
        (date(2017, 1, 1), 2017, 1, 1, 52, 0, 1, 1, 10),
        (date(2017, 1, 2), 2017, 1, 1, 1, 1, 0, 0, 0),
    ]


def test_untaxed_litres_are_reported_separately(worked):
    sales = [
        {"volume": 750, "sales_quantity": 2, "excise_tax": "1"},
        {"volume": 500, "excise_tax": None},
        {"volume": None, "excise_tax": None},
    ]
    assert values(worked(queries.excise_by_month, retail_sales=sales)) == [
        (1, date(2016, 3, 1), 1, 2, 1, 2, Decimal("0.5"), 1)
    ]


def test_frequent_brands_have_at_least_one_percent_of_store_sales_lines(worked):
    sales = [{}] * 296 + [{"brand": 2}] * 3 + [{"brand": 3}, {"brand": None}]
    frequent_brands_df = worked(queries.heavy_brands_per_store, retail_sales=sales)
    assert values(frequent_brands_df) == [(1, 1, 300, 296), (1, 2, 300, 3)]
