"""Queries that run the full refresh or individual steps on a directory of source tables.

Queries that write data use the run's scratch space and return the result read back from it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskledger.operators.joins import union_by_name
from caskledger.plans import gold, reports, silver
from caskledger.plans.inputs import (
    build_gold_layer,
    read_product_pnl,
    read_purchases,
    read_sales,
)
from caskledger.plans.reports import DEFAULT_THRESHOLDS, Thresholds
from caskledger.plans.steps import RefreshPipeline
from caskledger.schemas import FEED_SCHEMAS
from caskledger.sources.tables import read_feeds, read_table
from caskledger.storage.layer import Layer, Snapshot
from caskledger.storage.outputs import OutputFolder
from caskledger.storage.scratch import scratch_dir


def run_all_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest, transform and report steps, and return the rows of the six reports."""
    warehouse_dir = scratch_dir(spark, "warehouse")
    reports_dir = scratch_dir(spark, "reports")
    pipeline = RefreshPipeline(spark, data_dir, warehouse_dir, reports_dir)
    pipeline.run()
    return reports.read_exported_rows(pipeline.reports())


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from the distinct price list entries."""
    return silver.dim_product(read_table(spark, data_dir, "purchase_prices"))


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store dimension from the stores and cities in the opening inventory."""
    return silver.dim_store(read_table(spark, data_dir, "beg_inventory"))


def dim_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vendor dimension from the vendor numbers and names on purchase lines."""
    return silver.dim_vendor(read_table(spark, data_dir, "purchases"))


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table: valid sales lines with gapless surrogate keys."""
    return silver.fact_sales(read_table(spark, data_dir, "retail_sales"))


def fact_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the purchases fact table: valid purchase lines with gapless surrogate keys."""
    return silver.fact_purchases(read_table(spark, data_dir, "purchases"))


def fact_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inventory fact table by joining opening stock counts to closing counts."""
    return silver.fact_inventory(
        read_table(spark, data_dir, "beg_inventory"),
        read_table(spark, data_dir, "end_inventory"),
    )


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema and return control totals for its seven tables."""
    layer = Layer.in_scratch(spark, "silver")
    silver.publish_silver(read_feeds(spark, data_dir), layer)
    return silver.control_totals(layer.snapshot())


def product_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded sales totals used for each product's P&L."""
    return gold.sales_by_product(read_sales(spark, data_dir))


def product_purchase_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded purchase totals used for each product's P&L."""
    return gold.purchases_by_product(read_purchases(spark, data_dir))


def product_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute P&L per product: revenue less all purchases and excise tax."""
    return read_product_pnl(spark, data_dir)


def brand_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute P&L per brand."""
    return gold.brand_pnl(product_pnl(spark, data_dir))


def top_products_profit(
    spark: SparkSession, data_dir: str, cut: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the top products by gross profit, excluding low-volume products."""
    return reports.TOP_PRODUCTS_PROFIT.run(product_pnl(spark, data_dir), cut)


def top_products_margin(
    spark: SparkSession, data_dir: str, cut: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the top products by gross margin, excluding low-volume products."""
    return reports.TOP_PRODUCTS_MARGIN.run(product_pnl(spark, data_dir), cut)


def top_brands_profit(
    spark: SparkSession, data_dir: str, cut: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the top brands by gross profit, excluding low-volume brands."""
    return reports.TOP_BRANDS_PROFIT.run(brand_pnl(spark, data_dir), cut)


def top_brands_margin(
    spark: SparkSession, data_dir: str, cut: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the top brands by gross margin, excluding low-volume brands."""
    return reports.TOP_BRANDS_MARGIN.run(brand_pnl(spark, data_dir), cut)


def drop_products(
    spark: SparkSession, data_dir: str, cut: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return all loss-making products that meet the volume threshold, worst first."""
    return reports.DROP_PRODUCTS.run(product_pnl(spark, data_dir), cut)


def drop_brands(
    spark: SparkSession, data_dir: str, cut: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return all loss-making brands that meet the volume threshold, worst first."""
    return reports.DROP_BRANDS.run(brand_pnl(spark, data_dir), cut)


def build_gold(
    spark: SparkSession, data_dir: str, cut: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Publish gold from stored silver and return control totals for its two tables and six views."""
    return gold.control_totals(build_gold_layer(spark, data_dir, cut).snapshot())


def export_reports(
    spark: SparkSession, data_dir: str, cut: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Export the six reports from the gold layer and return their rows."""
    folder = OutputFolder.in_scratch(spark)
    reports.export(build_gold_layer(spark, data_dir, cut).snapshot(), folder)
    return reports.read_exported_rows(folder)
