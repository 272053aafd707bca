"""Revenue breakdowns and trends. ``sales`` must contain only valid lines."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from caskledger.analytics.profit import store_cities
from caskledger.functions.dates import TRADING_YEAR, Period, month_of
from caskledger.functions.money import (
    HIGH_PRECISION_TYPE,
    divide_to_cents,
    to_money,
    sum_money,
    sum_tax,
    sum_or_zero,
)
from caskledger.operators.joins import lookup_join
from caskledger.plans.silver import dim_date
from caskledger.schemas import PRODUCT_KEYS
from caskledger.storage.scratch import materialize

# Revenue is ranked within log-scale bands 0.1% wide; 42,000 bands cover all possible amounts.
_BANDS_PER_LOG_UNIT = 1000


def product_abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by revenue and assign ABC classes by the revenue share of higher-ranked products.

    To avoid ranking all products in a single task, equal amounts are grouped into one row and
    ranked within narrow bands. The unpartitioned window processes only one row per band.
    """
    product_revenue = sales.groupBy(PRODUCT_KEYS).agg(
        sum_money("sales_dollars").alias("revenue")
    )
    products = materialize(product_revenue.filter("revenue > 0"))
    revenue_groups = (
        products.groupBy("revenue")
        .agg(F.count("*").alias("products"), sum_money("revenue").alias("dollars"))
        .withColumn("band", F.floor(F.log("revenue") * _BANDS_PER_LOG_UNIT))
    )

    def sum_preceding(column: str, window: WindowSpec) -> Column:
        return F.sum(column).over(window) - F.col(column)

    global_window = Window.orderBy(F.desc("band"))
    unbounded_window = global_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    band_offsets = (
        revenue_groups.groupBy("band")
        .agg(F.sum("products").alias("products"), sum_money("dollars").alias("dollars"))
        .select(
            "band",
            sum_preceding("products", global_window).alias("products_above"),
            sum_preceding("dollars", global_window).alias("dollars_above"),
            to_money(F.sum("dollars").over(unbounded_window)).alias("overall"),
        )
    )
    band_window = Window.partitionBy("band").orderBy(F.desc("revenue"))
    scaled_revenue_above = F.col("revenue_above") * 100
    abc_class = (
        F.when(scaled_revenue_above < F.col("overall") * a_percent, "A")
        .when(scaled_revenue_above < F.col("overall") * b_percent, "B")
        .otherwise("C")
    )
    ranks = (
        revenue_groups.join(F.broadcast(band_offsets), "band")
        .withColumns(
            {
                "revenue_rank": F.col("products_above")
                + sum_preceding("products", band_window)
                + 1,
                "revenue_above": to_money(
                    F.col("dollars_above") + sum_preceding("dollars", band_window)
                ),
            }
        )
        .select(
            "revenue", "revenue_rank", "revenue_above", abc_class.alias("abc_class")
        )
    )
    return lookup_join(products, ranks, ["revenue"])


def revenue_bridge(sales: DataFrame) -> DataFrame:
    """Break down each brand's quarterly revenue change into volume, price, new and lost products."""
    quarterly_sales = (
        sales.filter(F.col("sales_date").isNotNull())
        .groupBy(*PRODUCT_KEYS, F.trunc("sales_date", "quarter").alias("sold_in"))
        .agg(
            F.sum("sales_quantity").alias("units"),
            sum_money("sales_dollars").alias("dollars"),
        )
    )
    # Emit each row twice: for its own quarter, and as the prior values for the next quarter.
    is_prior = F.col("months_ahead") > 0
    quarter_pairs = (
        quarterly_sales.withColumn("months_ahead", F.explode(F.lit([0, 3])))
        .groupBy(
            *PRODUCT_KEYS,
            F.add_months("sold_in", "months_ahead").alias("quarter_start"),
        )
        .agg(
            F.max(F.when(~is_prior, F.col("units"))).alias("units"),
            F.max(F.when(~is_prior, F.col("dollars"))).alias("dollars"),
            F.max(F.when(is_prior, F.col("units"))).alias("prior_units"),
            F.max(F.when(is_prior, F.col("dollars"))).alias("prior_dollars"),
        )
    )
    current_revenue = F.col("dollars")
    prior_revenue = F.col("prior_dollars")
    prior_units = F.col("prior_units")
    volume_effect = divide_to_cents(
        (F.col("units") - prior_units) * prior_revenue, prior_units
    )
    return (
        quarter_pairs.withColumn("volume", volume_effect)
        .groupBy("brand", "quarter_start")
        .agg(
            sum_money(prior_revenue).alias("prior_revenue"),
            sum_money(current_revenue).alias("revenue"),
            sum_money("volume").alias("volume_effect"),
            sum_money(current_revenue - prior_revenue - F.col("volume")).alias(
                "price_effect"
            ),
            sum_money(F.when(prior_revenue.isNull(), current_revenue)).alias(
                "new_revenue"
            ),
            sum_money(F.when(current_revenue.isNull(), prior_revenue)).alias(
                "lost_revenue"
            ),
        )
    )


def sales_cube(
    sales: DataFrame, beg_inventory: DataFrame, period: Period = TRADING_YEAR
) -> DataFrame:
    """Aggregate sales by city, quarter and classification with all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for city, 2 for quarter and 1 for
    classification. Lines are pre-aggregated before the city join and the cube's eightfold expansion.
    """
    quarter = F.when(period.holds("sales_date"), F.quarter("sales_date")).alias(
        "quarter"
    )
    store_sales = sales.groupBy("store", quarter, "classification", "brand").agg(
        *_sales_aggregations()
    )
    dimensions = ["city", "quarter", "classification"]
    aggregations = [
        F.sum("row_count").alias("row_count"),
        F.sum("units").alias("units"),
        sum_money("revenue").alias("revenue"),
    ]
    return (
        lookup_join(store_sales, store_cities(beg_inventory), ["store"])
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *aggregations,
            F.count_distinct("brand").alias("brands"),
        )
        .select("rolled_up", *dimensions, "row_count", "units", "revenue", "brands")
    )


def sales_calendar(sales: DataFrame, period: Period = TRADING_YEAR) -> DataFrame:
    """Join daily sales totals to the date dimension for analysis by weekday, week or quarter."""
    period_sales = sales.filter(period.holds("sales_date"))
    daily_sales = period_sales.groupBy(F.col("sales_date").alias("date_key")).agg(
        *_sales_aggregations()
    )
    calendar = dim_date(sales.sparkSession, period).join(
        daily_sales, "date_key", "left"
    )
    return calendar.fillna(0, ["row_count", "units", "revenue"])


def store_daily_trend(sales: DataFrame, period: Period = TRADING_YEAR) -> DataFrame:
    """Compute revenue per store for every day of the period, with trailing and cumulative totals."""
    daily_sales = (
        sales.filter(period.holds("sales_date") & F.col("store").isNotNull())
        .groupBy("store", "sales_date")
        .agg(sum_money("sales_dollars").alias("revenue"))
    )
    # Fill date gaps: each sales date generates the missing dates after it, and a store's first
    # sales date also generates those before it.
    sales_window = Window.partitionBy("store").orderBy("sales_date")
    start_date = F.when(F.row_number().over(sales_window) == 1, period.first).otherwise(
        F.col("sales_date")
    )
    end_date = F.coalesce(
        F.date_sub(F.lead("sales_date").over(sales_window), 1), F.lit(period.last)
    )
    revenue = F.col("revenue")
    revenue_ytd = F.col("revenue_ytd")
    calendar_window = Window.partitionBy("store").orderBy("date_key")

    def trailing_revenue(days: int) -> Column:
        return to_money(revenue_ytd - F.lag(revenue_ytd, days, 0).over(calendar_window))

    return (
        daily_sales.withColumn("days", F.sequence(start_date, end_date))
        .withColumn("date_key", F.explode("days"))
        .withColumn(
            "revenue", F.when(F.expr("date_key = sales_date"), revenue).otherwise(0)
        )
        .withColumn("revenue_ytd", to_money(F.sum(revenue).over(calendar_window)))
        .select(
            "store",
            "date_key",
            "revenue",
            trailing_revenue(7).alias("revenue_7d"),
            trailing_revenue(28).alias("revenue_28d"),
            "revenue_ytd",
            to_money(revenue - F.lag(revenue, 7).over(calendar_window)).alias(
                "week_change"
            ),
        )
    )


def excise_by_month(sales: DataFrame) -> DataFrame:
    """Sum excise tax and litres per store, month and classification; count lines missing either."""
    millilitres = (F.col("sales_quantity").cast("long") * F.col("volume")).cast(
        "decimal(19,0)"
    )
    is_untaxed = F.col("excise_tax").isNull()
    return sales.groupBy(
        "store", month_of("sales_date").alias("month"), "classification"
    ).agg(
        (sum_or_zero(millilitres) / 1000).cast(HIGH_PRECISION_TYPE).alias("litres"),
        sum_tax("excise_tax").alias("excise_tax"),
        F.count_if(is_untaxed).alias("untaxed_rows"),
        (sum_or_zero(F.when(is_untaxed, millilitres)) / 1000)
        .cast(HIGH_PRECISION_TYPE)
        .alias("untaxed_litres"),
        F.count_if(F.col("volume").isNull()).alias("unmeasured_rows"),
    )


def _sales_aggregations() -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        F.sum("sales_quantity").alias("units"),
        sum_money("sales_dollars").alias("revenue"),
    ]
