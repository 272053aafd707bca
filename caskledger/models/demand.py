"""Demand forecasting and price elasticity. ``sales`` must contain only valid line items."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskledger.functions.dates import month_of
from caskledger.functions.money import sum_money, sum_or_zero
from caskledger.schemas import PRODUCT_KEYS
from caskledger.storage.scratch import materialize

# Half-life of the exponential decay used to weight weeks in a brand's market share.
HALF_LIFE_WEEKS = 26
# Number of trailing weeks averaged to estimate the current market size.
RECENT_WEEKS = 4


def price_elasticity(
    sales: DataFrame, min_months: int = 6, min_range_pct: int = 1
) -> DataFrame:
    """Fit a least-squares regression of log monthly units on log price for each product.

    Products need at least ``min_months`` months of sales and a price range of at least
    ``min_range_pct`` percent. All regressions run in a single aggregation.
    """
    price = F.col("dollars").cast("double") / F.col("units")
    price_point = F.struct(price, "dollars", "units")
    low, high = F.col("cheapest"), F.col("dearest")
    # Cross-multiply so that rounding cannot exclude a range exactly at the threshold.
    price_varies = high.dollars * low.units * 100 >= low.dollars * high.units * (
        100 + min_range_pct
    )
    return (
        sales.filter(F.col("sales_date").isNotNull())
        .groupBy(*PRODUCT_KEYS, month_of("sales_date"))
        .agg(
            F.sum("sales_quantity").alias("units"),
            sum_money("sales_dollars").alias("dollars"),
        )
        .filter("dollars > 0")
        .groupBy(PRODUCT_KEYS)
        .agg(
            F.count("*").cast("int").alias("months"),
            F.regr_slope(F.log("units"), F.log(price)).alias("elasticity"),
            F.regr_intercept(F.log("units"), F.log(price)).alias("intercept"),
            F.min(price_point).alias("cheapest"),
            F.max(price_point).alias("dearest"),
        )
        .filter((F.col("months") >= min_months) & price_varies)
        .drop("cheapest", "dearest")
    )


def demand_forecast(
    sales: DataFrame, origin: date, horizon_weeks: int = 4
) -> DataFrame:
    """Forecast weekly units per brand from ``origin`` onwards, using only earlier sales.

    Most brands' sales are too sparse to estimate seasonality, so mean demand is the brand's market
    share times the recent market size. Demand is intermittent and right-skewed, so the forecast is
    the median of a gamma distribution with the brand's mean and dispersion. The output also
    includes actual units and, as a baseline, the last observed week's units.
    """
    week = F.col("week")
    capped = F.col("usual_units").cast("double")
    weekly = materialize(_weekly_units(sales, origin, horizon_weeks))
    weight = F.pow(F.lit(2.0), week / HALF_LIFE_WEEKS)

    # One row per calendar week, so the unpartitioned window and the broadcast stay small.
    cumulative_window = Window.orderBy(F.desc("week"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    recent_mean_term = F.when(week >= -RECENT_WEEKS, capped / RECENT_WEEKS)
    market = (
        weekly.filter(week < 0)
        .groupBy("week")
        .agg(F.sum("usual_units").alias("usual_units"))
        .select(
            week.alias("first_week"),
            F.sum(capped * weight).over(cumulative_window).alias("market_since"),
            F.sum(recent_mean_term).over(full_window).alias("market_now"),
        )
    )

    def sum_week_units(week_offset: int) -> Column:
        return sum_or_zero(F.when(week == week_offset, F.col("units")))

    # Variance-to-mean ratio of weekly units since the brand's first sale, including zero weeks.
    dispersion = F.try_divide(F.sum(capped * capped), F.sum(capped)) - F.sum(
        capped
    ) / -F.min(week)
    brand_stats = weekly.groupBy("brand").agg(
        F.min(week).alias("first_week"),
        F.sum(capped * weight).alias("weighted_units"),
        F.when(F.min(week) < 0, dispersion).alias("lumpiness"),
        sum_week_units(-1).alias("baseline_units"),
        F.array(*map(sum_week_units, range(horizon_weeks))).alias("actuals"),
    )
    mean = F.try_divide("weighted_units", "market_since") * F.col("market_now")
    # The Wilson-Hilferty approximation of the median.
    median = mean * (1 - F.try_divide("lumpiness", 9 * mean)) ** 3
    is_new_brand = F.col("first_week") == -1
    forecast = F.when(is_new_brand, F.col("baseline_units")).otherwise(median)
    return (
        brand_stats.join(F.broadcast(market), "first_week")
        .select("*", F.posexplode("actuals").alias("ahead", "actual_units"))
        .select(
            "brand",
            F.date_add(F.lit(origin), F.col("ahead") * 7).alias("week_start"),
            "actual_units",
            "baseline_units",
            F.round(F.greatest(forecast, F.lit(0.0)), 4).alias("forecast_units"),
        )
    )


def _weekly_units(sales: DataFrame, origin: date, horizon_weeks: int) -> DataFrame:
    """Aggregate ``units`` by brand and ``week`` offset from ``origin``.

    Historical weeks also get ``usual_units``, which caps the brand's highest week at its second
    highest, so one bulk order or batch of resent rows distorts neither the brand nor the market.
    """
    week = F.floor(F.datediff("sales_date", F.lit(origin)) / 7)
    past_units = F.when(F.col("week") < 0, F.col("units"))
    next_highest = F.lead(past_units).over(
        Window.partitionBy("brand").orderBy(F.desc(past_units))
    )
    units_cap = F.zeroifnull(F.max("next_best").over(Window.partitionBy("brand")))
    return (
        sales.filter(F.col("brand").isNotNull() & (week < horizon_weeks))
        .groupBy("brand", week.alias("week"))
        .agg(F.sum("sales_quantity").alias("units"))
        .withColumn("next_best", next_highest)
        .withColumn(
            "usual_units", F.when(F.col("week") < 0, F.least("units", units_cap))
        )
        .drop("next_best")
    )
