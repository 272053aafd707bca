"""Shared query inputs, built from a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from caskledger.plans.gold import SILVER_INPUTS, product_pnl, publish_gold
from caskledger.plans.reports import DEFAULT_THRESHOLDS, Thresholds
from caskledger.plans.silver import (
    publish_silver,
    valid_purchases,
    valid_sales,
    vendors,
)
from caskledger.sources.tables import read_table
from caskledger.storage.layer import Layer


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid sales lines."""
    return valid_sales(read_table(spark, data_dir, "retail_sales"))


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid purchase lines."""
    return valid_purchases(read_table(spark, data_dir, "purchases"))


def read_product_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product P&L directly from the source tables, without writing the silver layer."""
    vendor_names = vendors(read_table(spark, data_dir, "purchases"))
    return product_pnl(
        read_sales(spark, data_dir), read_purchases(spark, data_dir), vendor_names
    )


def build_gold_layer(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Layer:
    """Publish gold and its three silver input tables to scratch space, and return the gold layer."""
    silver = Layer.in_scratch(spark, "silver")
    gold = Layer.in_scratch(spark, "gold")
    feeds = {
        feed: read_table(spark, data_dir, feed)
        for feed in ("retail_sales", "purchases")
    }
    publish_silver(feeds, silver, only=SILVER_INPUTS)
    publish_gold(silver.snapshot(), gold, thresholds)
    return gold
