"""Inventory analytics: shrinkage, turnover, stockouts and reorder points.

``sales`` and ``purchases`` must contain only valid lines. Duplicate stock counts for an inventory
ID are resolved by taking the maximum.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskledger.analytics.purchasing import lead_time
from caskledger.functions.dates import TRADING_YEAR, Period
from caskledger.functions.money import to_money, sum_or_zero
from caskledger.operators.joins import union_by_name
from caskledger.operators.skew import aggregate_colocated

# Z-score for a 95% service level (the share of replenishment cycles without a stockout).
SERVICE_FACTOR = 1.645


def opening_stock(beg_inventory: DataFrame) -> DataFrame:
    """Return one row per counted inventory ID with its ``opening`` units."""
    return (
        beg_inventory.filter(F.col("inventory_id").isNotNull())
        .groupBy("inventory_id")
        .agg(F.zeroifnull(F.max("on_hand")).cast("long").alias("opening"))
    )


def stock_movements(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Union receipts and sales into rows of ``inventory_id``, ``day``, ``received``, ``sold``."""
    return union_by_name(
        purchases.selectExpr(
            "inventory_id", "receiving_date AS day", "quantity AS received"
        ),
        sales.selectExpr("inventory_id", "sales_date AS day", "sales_quantity AS sold"),
    ).filter(F.col("inventory_id").isNotNull())


def inventory_shrinkage(
    sales: DataFrame,
    purchases: DataFrame,
    beg_inventory: DataFrame,
    end_inventory: DataFrame,
    period: Period = TRADING_YEAR,
) -> DataFrame:
    """Compute book stock minus the closing count per inventory ID, valued at the shelf price."""
    facts = union_by_name(
        stock_movements(sales, purchases).filter(period.holds("day")),
        beg_inventory.selectExpr(
            "inventory_id", "on_hand AS opening", "price AS opening_price"
        ),
        end_inventory.selectExpr(
            "inventory_id", "on_hand AS closing", "price AS closing_price"
        ),
    )
    shrink = F.col("opening") + F.col("received") - F.col("sold") - F.col("closing")
    return (
        facts.filter(F.col("inventory_id").isNotNull())
        .groupBy("inventory_id")
        .agg(
            F.zeroifnull(F.max("opening")).cast("long").alias("opening"),
            sum_or_zero("received").alias("received"),
            sum_or_zero("sold").alias("sold"),
            F.zeroifnull(F.max("closing")).cast("long").alias("closing"),
            F.coalesce(F.max("closing_price"), F.max("opening_price")).alias("price"),
        )
        .withColumns(
            {"shrink_units": shrink, "shrink_value": to_money(shrink * F.col("price"))}
        )
        .drop("price")
    )


def inventory_turnover(
    sales: DataFrame,
    beg_inventory: DataFrame,
    end_inventory: DataFrame,
    period: Period = TRADING_YEAR,
) -> DataFrame:
    """Compute inventory turnover and days of supply per store and brand."""
    group_keys = ["store", "brand"]
    stock_counts = (
        union_by_name(
            beg_inventory.select(
                *group_keys, "inventory_id", F.col("on_hand").alias("opening")
            ),
            end_inventory.select(
                *group_keys, "inventory_id", F.col("on_hand").alias("closing")
            ),
        )
        .groupBy(*group_keys, "inventory_id")
        .agg(F.max("opening").alias("opening"), F.max("closing").alias("closing"))
    )
    period_sales = sales.filter(period.holds("sales_date")).select(
        *group_keys, "sales_quantity"
    )
    closing_units = F.col("closing_units")
    units_sold = F.col("units_sold")
    mean_stock = (F.col("opening_units") + closing_units) / 2
    return (
        union_by_name(stock_counts, period_sales)
        .dropna(subset=group_keys)
        .groupBy(group_keys)
        .agg(
            sum_or_zero("opening").alias("opening_units"),
            sum_or_zero("closing").alias("closing_units"),
            sum_or_zero("sales_quantity").alias("units_sold"),
        )
        .withColumns(
            {
                "turnover": F.when(mean_stock > 0, units_sold / mean_stock),
                "days_of_supply": F.try_divide(
                    period.length * closing_units, units_sold
                ),
            }
        )
    )


def stockout_spells(
    sales: DataFrame,
    purchases: DataFrame,
    beg_inventory: DataFrame,
    period: Period = TRADING_YEAR,
) -> DataFrame:
    """Find the ranges of consecutive days on which an inventory ID's book stock was 0 or less.

    A balance carries forward until the next movement, so only days with movements are processed.
    """
    movements = union_by_name(
        opening_stock(beg_inventory).withColumn("day", F.lit(period.first)),
        stock_movements(sales, purchases).filter(period.holds("day")),
    )
    delta = F.coalesce("opening", "received", -F.col("sold")).alias("change")
    window = Window.partitionBy("inventory_id").orderBy("day")
    valid_until = F.coalesce(
        F.date_sub(F.lead("day").over(window), 1), F.lit(period.last)
    )
    return (
        aggregate_colocated(
            movements.select("inventory_id", "day", delta), ["inventory_id"], ["day"]
        )
        .withColumns(
            {"balance": F.sum("change").over(window), "held_until": valid_until}
        )
        # Gaps and islands: rows in the same stockout share a running count of in-stock rows.
        .withColumn("spell", F.count_if(F.col("balance") > 0).over(window))
        .filter("balance <= 0")
        .groupBy("inventory_id", "spell")
        .agg(
            F.min("day").alias("first_day"),
            F.max("held_until").alias("last_day"),
            (F.datediff(F.max("held_until"), F.min("day")) + 1).alias("days"),
            F.min("balance").alias("lowest_balance"),
        )
        .drop("spell")
    )


def reorder_points(
    sales: DataFrame,
    purchases: DataFrame,
    period: Period = TRADING_YEAR,
    service_factor: float = SERVICE_FACTOR,
) -> DataFrame:
    """Compute safety stock and reorder point per inventory ID from daily demand and lead time.

    Days without sales count as zero demand but need no rows, since they add nothing to the sum or
    the sum of squares. IDs with no deliveries fall back to the overall mean lead time.
    """
    units = F.col("units").cast("decimal(18,0)")
    demand = (
        sales.filter(period.holds("sales_date") & F.col("inventory_id").isNotNull())
        .groupBy("inventory_id", "sales_date")
        .agg(F.sum("sales_quantity").alias("units"))
        .groupBy("inventory_id")
        .agg(F.sum("units").alias("units"), F.sum(units * units).alias("squares"))
    )
    item_lead_times = purchases.groupBy("inventory_id").agg(
        F.avg(lead_time()).alias("lead_days")
    )
    default_lead_days = purchases.agg(F.avg(lead_time())).scalar()
    # Use exact integer arithmetic so that constant demand has a variance of exactly 0.
    variance_numerator = (F.col("squares") * period.length - units * units).cast(
        "double"
    )
    lead_days = F.col("lead_days")
    return (
        demand.join(item_lead_times, "inventory_id", "left")
        .select(
            "inventory_id",
            (F.col("units") / period.length).alias("daily_mean"),
            (F.sqrt(variance_numerator) / period.length).alias("daily_stddev"),
            F.coalesce(lead_days, default_lead_days).alias("lead_days"),
        )
        .withColumn(
            "safety_stock", service_factor * F.col("daily_stddev") * F.sqrt(lead_days)
        )
        .withColumn(
            "reorder_point", F.col("daily_mean") * lead_days + F.col("safety_stock")
        )
    )
