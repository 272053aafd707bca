"""Gold layer: profit and loss (P&L) per product and per brand.

Cost of goods covers all purchases in the period, not only the units sold. Both fact tables are
partially aggregated by product before the shuffle, so best-sellers cause no skew. The two
aggregates are co-partitioned and join without a further shuffle.
"""

import logging
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskledger.functions.money import (
    TAX_TYPE,
    divide_to_cents,
    margin_pct,
    to_money,
    sum_money,
    sum_or_zero,
)
from caskledger.operators.joins import union_by_name
from caskledger.plans.reports import REPORTS, DEFAULT_THRESHOLDS, Thresholds
from caskledger.schemas import PRODUCT_KEYS
from caskledger.storage.layer import Draft, Layer, Snapshot

log = logging.getLogger(__name__)

UNKNOWN_VENDOR = "UNKNOWN"
SILVER_INPUTS = ("fact_sales", "fact_purchases", "dim_vendor")


def sales_aggregates() -> dict[str, Column]:
    """Return unrounded aggregates for valid sales, with averages as mergeable sums and counts."""
    return {
        "sales_lines": F.count("sales_dollars"),
        "units_sold": F.sum("sales_quantity"),
        "revenue": F.sum("sales_dollars"),
        "excise_tax": F.sum("excise_tax"),
        "taxed_lines": F.count("excise_tax"),
        "sales_price_sum": F.sum("sales_price"),
        "sales_price_count": F.count("sales_price"),
        "sales_vendor": F.max("vendor_no"),
    }


def purchase_aggregates() -> dict[str, Column]:
    """Return unrounded aggregates for valid purchases, mergeable like ``sales_aggregates``."""
    return {
        "units_bought": F.sum("quantity"),
        "spend": F.sum("dollars"),
        "purchase_price_sum": F.sum("purchase_price"),
        "purchase_price_count": F.count("purchase_price"),
        "purchase_vendor": F.max("vendor_number"),
        "last_received": F.max("receiving_date"),
    }


def aggregate_by(df: DataFrame, keys: list[str], aggs: dict[str, Column]) -> DataFrame:
    return df.groupBy(keys).agg(*(expr.alias(name) for name, expr in aggs.items()))


def sales_by_product(sales: DataFrame) -> DataFrame:
    return aggregate_by(sales, PRODUCT_KEYS, sales_aggregates())


def purchases_by_product(purchases: DataFrame) -> DataFrame:
    return aggregate_by(purchases, PRODUCT_KEYS, purchase_aggregates())


def match_purchases(sold: DataFrame, bought: DataFrame | None) -> DataFrame:
    """Add purchase totals and a vendor number to each sold product.

    A product with a null brand, description or size matches no purchases. The vendor comes from
    its purchases, falling back to its sales lines. Pass ``bought=None`` to skip the join when
    ``sold`` already contains both sales and purchase totals.
    """
    if bought is None:
        keys_not_null = reduce(and_, [F.col(key).isNotNull() for key in PRODUCT_KEYS])
        matched = sold.withColumns(
            {name: F.when(keys_not_null, F.col(name)) for name in purchase_aggregates()}
        )
    else:
        matched = sold.join(bought, PRODUCT_KEYS, "left")
    return matched.withColumn(
        "vendor_number", F.coalesce("purchase_vendor", "sales_vendor")
    )


def pnl_from_totals(
    sold: DataFrame, bought: DataFrame | None, vendors: DataFrame
) -> DataFrame:
    """Compute P&L from per-product totals, with one row per product and vendor name.

    Missing purchases count as zero cost, but missing tax leaves profit and margin null.
    """
    vendor_names = vendors.select("vendor_number", "vendor_name")
    revenue = F.col("revenue")
    cogs = F.zeroifnull("spend")
    profit = revenue - cogs - F.col("excise_tax")
    avg_sales_price = divide_to_cents(
        F.col("sales_price_sum"), F.col("sales_price_count")
    )
    avg_purchase_price = divide_to_cents(
        F.col("purchase_price_sum"), F.col("purchase_price_count")
    )
    return (
        match_purchases(sold, bought)
        .join(vendor_names, "vendor_number", "left")
        .select(
            *PRODUCT_KEYS,
            F.coalesce("vendor_name", F.lit(UNKNOWN_VENDOR)).alias("vendor_name"),
            to_money(revenue).alias("total_revenue"),
            to_money(cogs).alias("total_cogs"),
            F.col("excise_tax").cast(TAX_TYPE).alias("total_excise_tax"),
            to_money(profit).alias("gross_profit"),
            margin_pct(profit, revenue).alias("gross_margin_pct"),
            F.col("units_sold").alias("total_qty_sold"),
            avg_sales_price.alias("avg_sales_price"),
            to_money(F.coalesce(avg_purchase_price, F.lit(0))).alias(
                "avg_purchase_price"
            ),
        )
    )


def product_pnl(
    sales: DataFrame, purchases: DataFrame, vendors: DataFrame
) -> DataFrame:
    """Compute revenue less all purchases and excise tax from valid sales and purchase lines."""
    return pnl_from_totals(
        sales_by_product(sales), purchases_by_product(purchases), vendors
    )


def brand_pnl(products: DataFrame, collation: str = "UTF8_BINARY") -> DataFrame:
    """Roll up the rounded ``product_pnl`` rows by brand, so brand and product totals reconcile.

    Each brand takes its maximum vendor name under ``collation`` (code point order by default).
    """
    revenue = F.sum("total_revenue")
    profit = F.sum("gross_profit")
    return products.groupBy("brand").agg(
        F.max(F.collate("vendor_name", collation)).cast("string").alias("vendor_name"),
        to_money(revenue).alias("total_revenue"),
        to_money(F.sum("total_cogs")).alias("total_cogs"),
        F.sum("total_excise_tax").cast(TAX_TYPE).alias("total_excise_tax"),
        to_money(profit).alias("gross_profit"),
        margin_pct(profit, revenue).alias("gross_margin_pct"),
        F.sum("total_qty_sold").alias("total_qty_sold"),
        F.count_distinct("description").alias("distinct_skus"),
    )


def create_report_views(
    draft: Draft, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> None:
    """Define the six report views over ``product_pnl`` and ``brand_pnl`` in a draft."""
    for report in REPORTS:
        draft.define_view(report.name, report.grain.table, report.sql(thresholds))


def publish_gold(
    silver: Snapshot, gold: Layer, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> None:
    """Rebuild both P&L tables from one silver snapshot and publish them with the report views."""
    with gold.publish() as draft:
        draft.clear()
        products = draft.replace(
            "product_pnl", product_pnl(*map(silver.read, SILVER_INPUTS))
        )
        draft.replace("brand_pnl", brand_pnl(products))
        create_report_views(draft, thresholds)
        draft.marks["silver_version"] = silver.version
    log.info("published profit and loss to %s", gold.folder.path)


def control_totals(gold: Snapshot) -> DataFrame:
    """Return row counts and sums for each stored table and view, to reconcile a refresh."""

    def compute_totals(name: str, kind: str) -> DataFrame:
        money_cols = ("total_revenue", "total_cogs", "gross_profit")
        return gold.read(name).agg(
            F.lit(name).alias("object_name"),
            F.lit(kind).alias("kind"),
            F.count("*").alias("row_count"),
            *[sum_money(col).alias(col) for col in money_cols],
            sum_or_zero("total_qty_sold").alias("total_qty_sold"),
        )

    table_totals = [compute_totals(name, "table") for name in gold.tables]
    return union_by_name(
        *table_totals, *[compute_totals(name, "view") for name in gold.views]
    )
