"""Queries that build the incremental tables in scratch space from a directory of source tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskledger.functions.dates import THIRD_QUARTER_CLOSE, Period
from caskledger.incremental import master_data, monthly
from caskledger.incremental.warehouse import Warehouse
from caskledger.plans.inputs import read_sales
from caskledger.plans.queries import fact_sales
from caskledger.plans.silver import vendors
from caskledger.schemas import VENDOR_COLUMNS
from caskledger.sources.tables import read_table
from caskledger.storage.layer import Layer
from caskledger.storage.scratch import scratch_dir

# Purchases seed the dimension, and their vendors are reprocessed on every later refresh.
VENDOR_SOURCES = (*VENDOR_COLUMNS, "purchases")
OCTOBER = Period(date(2016, 10, 1), date(2016, 10, 31))


def partitioned_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales fact table partitioned by month and return the totals per partition."""
    layer = Layer.in_scratch(spark, "sales_by_month")
    monthly.write_partitioned_by_month(layer, fact_sales(spark, data_dir))
    return monthly.partition_totals(layer.read("fact_sales"))


def late_month_restatement(
    spark: SparkSession, data_dir: str, closed_on: date = THIRD_QUARTER_CLOSE
) -> DataFrame:
    """Compare monthly totals with and without the sales that arrived after the books closed."""
    layer = Layer.in_scratch(spark, "summary")
    sales = read_sales(spark, data_dir)
    is_on_time = F.col("load_date") <= closed_on
    monthly.merge_into_summary(layer, f"up to {closed_on}", sales.filter(is_on_time))
    before = layer.read(monthly.SUMMARY_TABLE)
    monthly.merge_into_summary(layer, f"after {closed_on}", sales.filter(~is_on_time))
    return monthly.compare_summary_versions(before, layer.read(monthly.SUMMARY_TABLE))


def stock_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the closing count into the opening count and return the current stock."""
    layer = Layer.in_scratch(spark, "stock")
    master_data.merge_stock_count(
        layer, read_table(spark, data_dir, "beg_inventory"), "start_date"
    )
    master_data.merge_stock_count(
        layer, read_table(spark, data_dir, "end_inventory"), "end_date"
    )
    return layer.read(master_data.STOCK_TABLE)


def vendor_insert_ignore(
    spark: SparkSession, data_dir: str, sources: Sequence[str] = VENDOR_SOURCES
) -> DataFrame:
    """Build the vendor dimension by inserting the new vendors from each source in order."""
    layer = Layer.in_scratch(spark, "vendors")
    for source in sources:
        source_vendors = vendors(
            read_table(spark, data_dir, source), VENDOR_COLUMNS[source]
        )
        master_data.insert_new_vendors(layer, source_vendors, source)
    return layer.read(master_data.VENDOR_TABLE)


def withdraw_loads(
    spark: SparkSession, data_dir: str, days: Period = OCTOBER
) -> DataFrame:
    """Return product profit and loss after rolling back the loads in a date range."""
    warehouse = Warehouse.at(spark, scratch_dir(spark, "warehouse"))
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("retail_sales", "purchases")
    }
    warehouse.apply_load("everything so far", tables)
    warehouse.withdraw(days)
    return warehouse.gold.read("product_pnl")
