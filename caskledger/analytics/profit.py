"""Profit and loss by dimensions other than product and brand.

``sales`` and ``purchases`` must contain only valid lines. Unlike the gold layer, this module
treats null amounts as 0.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskledger.functions.dates import month_of
from caskledger.functions.money import (
    TAX_TYPE,
    divide_to_cents,
    margin_pct,
    to_money,
    sum_money,
    sum_tax,
    sum_or_zero,
)
from caskledger.operators.joins import union_by_name
from caskledger.operators.running import top_n_per_group
from caskledger.plans.gold import (
    UNKNOWN_VENDOR,
    match_purchases,
    purchases_by_product,
    sales_by_product,
)
from caskledger.plans.silver import stores
from caskledger.schemas import PRODUCT_KEYS


def store_cities(beg_inventory: DataFrame) -> DataFrame:
    """Return one city per store, taking the maximum of its spellings, to avoid join fan-out."""
    by_store = stores(beg_inventory).groupBy(F.col("store_id").alias("store"))
    return by_store.agg(F.max("city").alias("city"))


def store_pnl(
    sales: DataFrame, purchases: DataFrame, beg_inventory: DataFrame
) -> DataFrame:
    """Compute profit per store as revenue less purchases and excise tax."""
    lines = union_by_name(
        sales.select("store", "sales_dollars", "excise_tax", "sales_quantity"),
        purchases.select("store", "dollars"),
    )
    totals = lines.groupBy("store").agg(
        *_pnl_aggregations(), sum_or_zero("sales_quantity").alias("total_qty_sold")
    )
    return totals.join(store_cities(beg_inventory), "store", "left").select(
        "store",
        "city",
        "total_revenue",
        "total_cogs",
        "total_excise_tax",
        to_money(_gross_profit()).alias("gross_profit"),
        margin_pct(_gross_profit(), F.col("total_revenue")).alias("gross_margin_pct"),
        "total_qty_sold",
    )


def vendor_pnl(
    sales: DataFrame, purchases: DataFrame, invoices: DataFrame, vendors: DataFrame
) -> DataFrame:
    """Compute profit per vendor net of invoiced freight, attributing each amount to one vendor."""
    lines = union_by_name(
        sales.select(
            F.col("vendor_no").alias("vendor_number"), "sales_dollars", "excise_tax"
        ),
        purchases.select("vendor_number", "dollars"),
        invoices.select("vendor_number", "freight"),
    )
    totals = lines.groupBy("vendor_number").agg(
        *_pnl_aggregations(), sum_money("freight").alias("total_freight")
    )
    vendor_names = vendors.groupBy("vendor_number").agg(
        F.max("vendor_name").alias("vendor_name")
    )
    net_profit = _gross_profit() - F.col("total_freight")
    return totals.join(vendor_names, "vendor_number", "left").select(
        "vendor_number",
        F.coalesce("vendor_name", F.lit(UNKNOWN_VENDOR)).alias("vendor_name"),
        "total_revenue",
        "total_cogs",
        "total_excise_tax",
        "total_freight",
        to_money(net_profit).alias("net_profit"),
        margin_pct(net_profit, F.col("total_revenue")).alias("net_margin_pct"),
    )


def monthly_brand_pnl(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute each brand's monthly profit, YTD profit and month-over-month revenue change."""
    lines = union_by_name(
        sales.select(
            "brand", F.col("sales_date").alias("day"), "sales_dollars", "excise_tax"
        ),
        purchases.select("brand", F.col("receiving_date").alias("day"), "dollars"),
    )
    monthly_totals = (
        lines.filter(F.col("day").isNotNull())
        .groupBy("brand", month_of("day").alias("month"))
        .agg(*_pnl_aggregations())
        .withColumn("gross_profit", to_money(_gross_profit()))
    )
    brand_window = Window.partitionBy("brand").orderBy("month")
    ytd_window = Window.partitionBy("brand", F.year("month")).orderBy("month")
    has_prior_month = F.lag("month").over(brand_window) == F.add_months("month", -1)
    prior_revenue = F.when(
        has_prior_month, F.lag("total_revenue").over(brand_window)
    ).otherwise(0)
    return monthly_totals.withColumn("prior_revenue", prior_revenue).select(
        "brand",
        "month",
        F.col("total_revenue").alias("revenue"),
        F.col("total_cogs").alias("cogs"),
        F.col("total_excise_tax").alias("excise_tax"),
        "gross_profit",
        to_money(F.sum("gross_profit").over(ytd_window)).alias("ytd_profit"),
        to_money(F.col("total_revenue") - F.col("prior_revenue")).alias(
            "revenue_change"
        ),
    )


def top_products_per_store(
    sales: DataFrame, purchases: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each store's most profitable products, using that store's own purchases as cost."""
    group_keys = ["store", *PRODUCT_KEYS]
    lines = union_by_name(
        sales.select(*group_keys, "sales_dollars", "excise_tax", "sales_quantity"),
        purchases.select(*group_keys, "dollars").dropna(subset=PRODUCT_KEYS),
    )
    profitable_products = (
        lines.filter(F.col("store").isNotNull())
        .groupBy(group_keys)
        .agg(
            *_pnl_aggregations(), sum_or_zero("sales_quantity").alias("total_qty_sold")
        )
        .withColumn("gross_profit", to_money(_gross_profit()))
        .filter("total_qty_sold > 0 AND gross_profit > 0")
    )
    sort_order = [F.desc("gross_profit"), *map(F.asc_nulls_last, PRODUCT_KEYS)]
    return top_n_per_group(profitable_products, ["store"], sort_order, top_n).select(
        "store",
        "position",
        *PRODUCT_KEYS,
        "total_revenue",
        "total_qty_sold",
        "gross_profit",
    )


def sold_unit_margin(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute product profit, expensing only the units sold at their weighted average cost.

    ``overstock_loss`` flags products that show a loss in the gold layer only due to overstocking.
    """
    products = match_purchases(
        sales_by_product(sales), purchases_by_product(purchases)
    ).select(
        *PRODUCT_KEYS,
        "units_sold",
        to_money("revenue").alias("revenue"),
        F.zeroifnull("excise_tax").cast(TAX_TYPE).alias("excise_tax"),
        F.zeroifnull("units_bought").alias("units_bought"),
        to_money(F.zeroifnull("spend")).alias("spend"),
    )
    net_revenue = F.col("revenue") - F.col("excise_tax")
    cost_of_sales = divide_to_cents(
        F.col("units_sold") * F.col("spend"), F.col("units_bought")
    )
    is_overstock_loss = (F.col("profit") > 0) & (net_revenue < F.col("spend"))
    return (
        products.withColumn("cost_of_sales", cost_of_sales)
        .withColumn("profit", to_money(net_revenue - F.col("cost_of_sales")))
        .withColumn("overstock_loss", F.coalesce(is_overstock_loss, F.lit(False)))
    )


def unsold_purchases(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return purchased products with no matching sale, whose cost the gold layer excludes."""
    sold_products = sales.select(PRODUCT_KEYS).distinct()
    mean_price = divide_to_cents(
        F.col("purchase_price_sum"), F.col("purchase_price_count")
    )
    return (
        purchases_by_product(purchases)
        .join(sold_products, PRODUCT_KEYS, "left_anti")
        .select(
            *PRODUCT_KEYS,
            to_money("spend").alias("total_cogs"),
            F.col("units_bought").alias("total_qty_purchased"),
            mean_price.alias("avg_purchase_price"),
            F.col("purchase_vendor").alias("vendor_number"),
            "last_received",
        )
    )


def balanced_product_pnl(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute product profit, counting each line exactly once to reconcile with the fact tables.

    Unlike the gold layer, this keeps unsold products, treats null keys as equal and does not
    duplicate a product for each of its vendor's names.
    """
    vendor = F.coalesce(F.max("vendor_number"), F.max("vendor_no")).alias(
        "vendor_number"
    )
    return (
        union_by_name(sales, purchases)
        .groupBy(PRODUCT_KEYS)
        .agg(
            *_pnl_aggregations(),
            sum_or_zero("sales_quantity").alias("total_qty_sold"),
            vendor,
        )
        .withColumn("gross_profit", to_money(_gross_profit()))
    )


def _pnl_aggregations() -> list[Column]:
    return [
        sum_money("sales_dollars").alias("total_revenue"),
        sum_money("dollars").alias("total_cogs"),
        sum_tax("excise_tax").alias("total_excise_tax"),
    ]


def _gross_profit() -> Column:
    return F.col("total_revenue") - F.col("total_cogs") - F.col("total_excise_tax")
