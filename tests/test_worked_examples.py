"""Hand-calculated test cases that also illustrate what each analysis computes."""

from datetime import date
from decimal import Decimal

import pytest

from caskledger.analytics import queries
from tests.support import values, write_tables


def test_fifo_consumes_opening_stock_then_oldest_lots(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        beg_inventory=[{"on_hand": 2}],
        purchases=[
            {"receiving_date": "2016-06-01", "quantity": 4, "purchase_price": "7"},
            {"receiving_date": "2016-01-10", "quantity": 3, "purchase_price": "5"},
        ],
        retail_sales=[
            {"sales_date": "2016-01-20", "sales_quantity": 4},
            {"sales_date": "2016-02-20", "sales_quantity": 6},
        ],
    )
    assert values(queries.fifo_cost_of_sales(spark, folder).drop("inventory_id")) == [
        (date(2016, 1, 1), 4, 2, 2, 0, 2 * 5),
        (date(2016, 2, 1), 6, 0, 5, 1, 5 + 4 * 7),
    ]


def test_moving_average_cost_applies_receipts_before_same_day_sales(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        purchases=[
            {"receiving_date": "2016-01-01", "quantity": 4, "dollars": "20"},
            {"receiving_date": "2016-01-03", "quantity": 2, "dollars": "18"},
        ],
        retail_sales=[
            {"sales_date": "2016-01-02", "sales_quantity": 2},
            {"sales_date": "2016-01-03", "sales_quantity": 5},
        ],
    )
    assert values(queries.moving_average_cost(spark, folder)) == [
        ("1_A_1", 0, 7, 2 * 5 + 4 * 7, 1)
    ]


@pytest.mark.parametrize(
    ("freight", "cents"), [("1", [34, 33, 33]), ("-1", [-33, -33, -34])]
)
def test_freight_is_fully_allocated_to_the_cent(spark, tmp_path, freight, cents):
    purchases = [{"inventory_id": inventory_id} for inventory_id in ("a", "b", None)]
    folder = write_tables(
        tmp_path, purchases=purchases, invoice_purchases=[{"freight": freight}]
    )
    allocations = values(queries.landed_cost(spark, folder), "inventory_id", "freight")
    assert [amount * 100 for _, amount in allocations] == cents


def test_overstocked_drop_candidate_is_profitable_including_ending_inventory(
    spark, tmp_path
):
    folder = write_tables(
        tmp_path,
        retail_sales=[{"sales_quantity": 100, "sales_dollars": "1000"}],
        purchases=[{"quantity": 200, "dollars": "1200"}],
        end_inventory=[{"on_hand": 90}, {"on_hand": 100}],
    )
    stranded_df = queries.stranded_stock(spark, folder)
    assert values(stranded_df, *stranded_df.columns[3:]) == [
        (-200, 1, 100, 1000, 600, 400)
    ]


def test_late_loads_move_brands_onto_and_off_the_drop_list(spark, tmp_path):
    late_load = {"load_date": "2016-10-01"}
    sales = [{"brand": brand, "sales_quantity": 200} for brand in (1, 2, 3, 4)]
    purchases = [{"brand": brand, "dollars": "15"} for brand in (1, 2)]
    folder = write_tables(
        tmp_path,
        retail_sales=[*sales, late_load | {"brand": 2}],
        purchases=[*purchases, late_load | {"brand": 3, "dollars": "15"}],
    )
    assert values(queries.drop_list_changes(spark, folder)) == [
        (1, "stayed", -5, -5),
        (2, "left", -5, 5),
        (3, "entered", 10, -5),
    ]


def test_balanced_pnl_corrects_gold_double_counting_and_omissions(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        retail_sales=[{"excise_tax": "0.5"}, {"size": None, "excise_tax": None}],
        purchases=[{}, {"size": None}, {"size": "unsold", "vendor_name": "Acme Ltd"}],
    )
    assert values(
        queries.balanced_product_pnl(spark, folder), "size", "gross_profit"
    ) == [
        ("1L", Decimal("3.5")),
        ("unsold", -6),
        (None, 4),
    ]
