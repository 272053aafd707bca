"""Inventory costing: cost history, as-of cost, FIFO, moving average and landed cost.

``sales`` and ``purchases`` must contain only valid lines. They are aggregated by day or month
before any sequential processing, so sequence length is bounded by the date range rather than by
a product's transaction volume.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskledger.analytics.stock import opening_stock
from caskledger.functions.dates import month_of
from caskledger.functions.money import (
    HIGH_PRECISION_TYPE,
    to_money,
    sum_money,
    sum_or_zero,
    integer_divide,
)
from caskledger.operators.as_of import as_of_join
from caskledger.operators.joins import union_by_name
from caskledger.operators.running import add_group_sums, add_running_sums
from caskledger.operators.skew import aggregate_colocated, has_hot_group
from caskledger.schemas import FINE_AMOUNT, ORDER_KEYS, PRODUCT_KEYS


def purchase_cost_history(purchases: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's unit cost, with one version per change."""
    product_window = Window.partitionBy(PRODUCT_KEYS).orderBy("valid_from")
    return (
        _daily_max_costs(purchases, "po_date", "valid_from")
        .withColumn("cost_before", F.lag("unit_cost").over(product_window))
        .filter(~F.col("unit_cost").eqNullSafe(F.col("cost_before")))
        .select(
            *PRODUCT_KEYS,
            F.row_number().over(product_window).alias("version"),
            "unit_cost",
            "valid_from",
            F.lead("valid_from").over(product_window).alias("valid_to"),
        )
    )


def sale_cost_as_of(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Join each sale to its product's latest received cost as of the sale date and add the margin."""
    columns = ["store", *PRODUCT_KEYS, "sales_date", "sales_quantity", "sales_dollars"]
    costs = _daily_max_costs(purchases, "receiving_date", "cost_date")
    lines = sales.select(*columns, "excise_tax")
    sales_with_cost = as_of_join(lines, costs, PRODUCT_KEYS, "sales_date", "cost_date")
    cost = F.col("sales_quantity") * F.col("unit_cost")
    margin = F.col("sales_dollars") - F.zeroifnull("excise_tax") - cost
    return sales_with_cost.select(
        *columns,
        "cost_date",
        "unit_cost",
        margin.cast(HIGH_PRECISION_TYPE).alias("margin"),
    )


def fifo_cost_of_sales(
    sales: DataFrame, purchases: DataFrame, beg_inventory: DataFrame
) -> DataFrame:
    """Compute the monthly FIFO cost of sales per inventory id.

    Each id's units form a queue: opening stock first, which has no known cost, then purchase lots
    in receipt order. Lots and monthly sales are both intervals in that queue, so a single
    sweep-line pass costs every month without joining months to lots or exploding units.
    """
    item_keys = ["inventory_id"]
    monthly_sales = (
        sales.dropna(subset=[*item_keys, "sales_date"])
        .groupBy(*item_keys, month_of("sales_date").alias("month"))
        .agg(F.sum("sales_quantity").alias("units_sold"))
    )
    lot_keys = [*item_keys, "receiving_date", "purchase_price"]
    lots = (
        purchases.dropna(subset=lot_keys)
        .groupBy(lot_keys)
        .agg(F.sum("quantity").alias("bought"))
    )
    # Check the lots for skew: an id has few months but can have any number of purchase prices.
    is_skewed = has_hot_group(lots, item_keys)
    # Opening stock sorts first and months last, so each row's running sums cover the rows it needs.
    running_totals = add_running_sums(
        union_by_name(opening_stock(beg_inventory), lots, monthly_sales),
        item_keys,
        ["month", "receiving_date", "purchase_price"],
        {
            "in_stock": F.greatest("opening", F.lit(0)),
            "bought_through": F.zeroifnull("bought"),
            "sold_through": F.zeroifnull("units_sold"),
        },
        is_skewed,
    )
    opening_units = F.col("in_stock")
    cumulative_sold = F.col("sold_through")
    queue_end = opening_units + F.col("bought_through")

    # Up to position x, a lot contributes max(x - start, 0) - max(x - end, 0) units. Multiplying by
    # price and summing over the lots gives a cumulative cost of x * slope - offset.
    sign, queue_position = F.col("sign"), F.col("at")
    signs = F.when(F.isnotnull("bought"), F.lit([1, -1])).when(
        F.isnotnull("month"), F.lit([0])
    )
    lot_boundary = F.when(sign == 1, queue_end - F.col("bought")).when(
        sign == -1, queue_end
    )
    slope_delta = (sign * F.zeroifnull("purchase_price")).cast(FINE_AMOUNT)
    cost_curve = add_running_sums(
        running_totals.withColumn("sign", F.explode(signs)).withColumn(
            "at", lot_boundary.otherwise(cumulative_sold)
        ),
        item_keys,
        ["at"],
        {"slope": slope_delta, "offset": slope_delta * queue_position},
        is_skewed,
    )

    def units_sold_before(position: Column) -> Column:
        return F.least(cumulative_sold, position) - F.least(
            cumulative_sold - F.col("units_sold"), position
        )

    cumulative_cost = F.col("cost_so_far")
    prior_cumulative_cost = F.lag(cumulative_cost, 1, 0).over(
        Window.partitionBy(item_keys).orderBy("month")
    )
    return (
        cost_curve.filter(sign == 0)
        .withColumn(
            "cost_so_far",
            (queue_position * F.col("slope") - F.col("offset")).cast("decimal(37,4)"),
        )
        .select(
            *item_keys,
            "month",
            "units_sold",
            units_sold_before(opening_units).alias("opening_units"),
            (units_sold_before(queue_end) - units_sold_before(opening_units)).alias(
                "purchased_units"
            ),
            (F.col("units_sold") - units_sold_before(queue_end)).alias(
                "uncovered_units"
            ),
            (cumulative_cost - prior_cumulative_cost)
            .cast(HIGH_PRECISION_TYPE)
            .alias("fifo_cost"),
        )
    )


def moving_average_cost(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute cost of sales and closing stock per inventory id using a perpetual moving average.

    Each day's receipts update the average before that day's sales are costed. Stock starts at 0
    because opening inventory has no cost. Units sold in excess of stock are reported as uncovered.
    """
    lines = union_by_name(
        purchases.selectExpr(
            "inventory_id", "receiving_date AS day", "quantity", "dollars"
        ),
        sales.selectExpr("inventory_id", "sales_date AS day", "sales_quantity"),
    )
    daily_totals = aggregate_colocated(
        lines.dropna(subset=["inventory_id", "day"]), ["inventory_id"], ["day"]
    ).select(
        "inventory_id",
        "day",
        F.zeroifnull("quantity").alias("received"),
        F.zeroifnull("dollars").cast("double").alias("paid"),
        F.zeroifnull("sales_quantity").alias("sold"),
    )

    def build_state(
        stock: Column, unit_cost: Column, cost_of_sales: Column, uncovered_units: Column
    ) -> Column:
        return F.struct(
            stock.cast("long").alias("closing_units"),
            unit_cost.cast("double").alias("unit_cost"),
            cost_of_sales.cast("double").alias("cost_of_sales"),
            uncovered_units.cast("long").alias("uncovered_units"),
        )

    def update_state(state: Column, day: Column) -> Column:
        stock = state.closing_units + day.received
        stock_value = F.zeroifnull(state.closing_units * state.unit_cost) + day.paid
        unit_cost = F.when(day.received > 0, stock_value / stock).otherwise(
            state.unit_cost
        )
        covered_units = F.least(stock, day.sold)
        cost_of_sales = state.cost_of_sales + F.zeroifnull(covered_units * unit_cost)
        return build_state(
            stock - covered_units,
            unit_cost,
            cost_of_sales,
            state.uncovered_units + day.sold - covered_units,
        )

    # The collected array is bounded: at most one element per calendar day.
    daily_movements = F.sort_array(
        F.collect_list(F.struct("day", "received", "paid", "sold"))
    )
    final_state = F.aggregate(
        daily_movements,
        build_state(F.lit(0), F.lit(None), F.lit(0), F.lit(0)),
        update_state,
    )
    return (
        daily_totals.groupBy("inventory_id")
        .agg(final_state.alias("books"))
        .select("inventory_id", "books.*")
    )


def landed_cost(purchases: DataFrame, invoices: DataFrame) -> DataFrame:
    """Allocate each order's invoiced freight to its items pro rata by value, exact to the cent.

    Uses the largest remainder method: shares are rounded down to whole cents, and the leftover
    cents go to the rows with the largest remainders.
    """
    eligible_lines = purchases.filter("dollars > 0").dropna(subset=ORDER_KEYS)
    order_items = eligible_lines.groupBy(*ORDER_KEYS, "inventory_id").agg(
        F.sum("quantity").alias("quantity"), sum_money("dollars").alias("dollars")
    )
    freight_by_order = invoices.groupBy(ORDER_KEYS).agg(
        sum_money("freight").alias("freight")
    )
    is_skewed = has_hot_group(order_items, ORDER_KEYS)
    sum_columns = {
        "order_dollars": F.col("dollars"),
        "order_freight": F.zeroifnull("freight"),
    }
    shares = add_group_sums(
        union_by_name(order_items, freight_by_order), ORDER_KEYS, sum_columns, is_skewed
    ).filter("dollars IS NOT NULL")
    order_dollars = to_money("order_dollars")
    share_numerator = (to_money("order_freight") * 100).cast("decimal(18,0)") * F.col(
        "dollars"
    )
    shares = shares.withColumn("lost", to_money(F.pmod(share_numerator, order_dollars)))
    shares = add_group_sums(
        shares, ORDER_KEYS, {"order_lost": F.col("lost")}, is_skewed
    )
    sort_order = [F.desc("lost"), F.asc_nulls_last("inventory_id")]
    ranked = add_running_sums(
        shares, ORDER_KEYS, sort_order, {"place": F.lit(1)}, is_skewed
    )
    gets_extra_cent = F.col("place") <= integer_divide(
        F.col("order_lost"), order_dollars
    )
    cents = integer_divide(
        share_numerator - F.col("lost"), order_dollars
    ) + gets_extra_cent.cast("long")
    freight = to_money(cents * F.lit(Decimal("0.01")))
    return ranked.select(
        *ORDER_KEYS,
        "inventory_id",
        "quantity",
        "dollars",
        freight.alias("freight"),
        to_money(F.col("dollars") + freight).alias("landed_dollars"),
    )


def _daily_max_costs(
    purchases: DataFrame, date_column: str, date_alias: str
) -> DataFrame:
    """Return the maximum purchase price per product and ``date_column`` (renamed ``date_alias``)."""
    return (
        purchases.dropna(subset=[*PRODUCT_KEYS, date_column, "purchase_price"])
        .groupBy(*PRODUCT_KEYS, F.col(date_column).alias(date_alias))
        .agg(F.max("purchase_price").alias("unit_cost"))
    )
