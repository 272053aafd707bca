"""Analyses for reviewing drop candidates before delisting them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskledger.functions.money import divide_to_cents, to_money, sum_money
from caskledger.operators.joins import union_by_name
from caskledger.plans.gold import purchases_by_product
from caskledger.plans.reports import DROP_BRANDS
from caskledger.plans.silver import with_trimmed_description
from caskledger.schemas import PRODUCT_KEYS


def stranded_stock(
    drop_products: DataFrame, purchases: DataFrame, end_inventory: DataFrame
) -> DataFrame:
    """Compute the closing stock that would be left unsold if each candidate were dropped.

    The gold layer expenses that stock in the year of purchase. ``profit_with_stock`` credits it
    back at average cost; a positive result means the product was overstocked, not unprofitable.
    Duplicate counts for the same inventory id and store resolve to the maximum. ``purchases``
    must contain only valid lines.
    """
    deduplicated_inventory = (
        with_trimmed_description(end_inventory)
        .filter("on_hand > 0")
        .groupBy(*PRODUCT_KEYS, "store", "inventory_id")
        .agg(F.max("on_hand").alias("on_hand"), F.max("price").alias("price"))
    )
    stock = deduplicated_inventory.groupBy(PRODUCT_KEYS).agg(
        F.count("*").alias("shelves"),
        F.sum("on_hand").alias("closing_units"),
        sum_money(F.col("on_hand") * F.col("price")).alias("shelf_value"),
    )
    stock_cost = divide_to_cents(
        F.col("closing_units") * to_money("spend"), F.col("units_bought")
    )
    stock_columns = ["shelves", "closing_units", "shelf_value"]
    # Deduplicate by product, since the report has one row per vendor name.
    candidates = drop_products.groupBy(PRODUCT_KEYS).agg(
        F.max("gross_profit").alias("gross_profit")
    )
    return (
        candidates.join(stock, PRODUCT_KEYS, "left")
        .join(purchases_by_product(purchases), PRODUCT_KEYS, "left")
        .fillna(0, stock_columns)
        .select(
            *candidates.columns,
            *stock_columns,
            stock_cost.alias("stock_cost"),
            to_money(F.col("gross_profit") + stock_cost).alias("profit_with_stock"),
        )
    )


def drop_list_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the brands that ``entered``, ``left`` or ``stayed`` on the drop list between refreshes.

    ``before`` and ``after`` are versions of ``brand_pnl``, such as two gold layer snapshots.
    """

    def label_snapshot(brands: DataFrame, suffix: str) -> DataFrame:
        listed_expr = f"{DROP_BRANDS.condition()} AS listed_{suffix}"
        return brands.selectExpr(
            "brand", f"gross_profit AS profit_{suffix}", listed_expr
        )

    was_listed = F.count_if("listed_before") > 0
    is_listed = F.count_if("listed_after") > 0
    change = (
        F.when(was_listed & is_listed, "stayed")
        .when(was_listed, "left")
        .when(is_listed, "entered")
    )
    return (
        union_by_name(label_snapshot(before, "before"), label_snapshot(after, "after"))
        .groupBy("brand")
        .agg(
            change.alias("change"),
            F.max("profit_before").alias("profit_before"),
            F.max("profit_after").alias("profit_after"),
        )
        .filter("change IS NOT NULL")
    )
