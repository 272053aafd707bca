"""Entry points for running data quality checks on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from caskledger.functions.dates import TRADING_YEAR, Period
from caskledger.plans.inputs import read_purchases, read_sales
from caskledger.quality import identity, reconciliation
from caskledger.sources.tables import read_feeds, read_table
from caskledger.storage.layer import Layer


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the sales and purchase lines that fail silver validation."""
    quarantine = Layer.in_scratch(spark, "quarantine")
    reconciliation.quarantine_rejects(read_feeds(spark, data_dir), quarantine)
    return reconciliation.rejected_lines(quarantine.snapshot())


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each brand's revenue and cost from bronze to gold."""
    return reconciliation.layer_reconciliation(
        read_table(spark, data_dir, "retail_sales"),
        read_table(spark, data_dir, "purchases"),
    )


def pnl_distortions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose reported profit is unreliable, with the reasons."""
    return reconciliation.pnl_distortions(
        read_table(spark, data_dir, "retail_sales"),
        read_table(spark, data_dir, "purchases"),
    )


def orphan_keys(
    spark: SparkSession, data_dir: str, period: Period = TRADING_YEAR
) -> DataFrame:
    """Find fact table keys with no matching dimension row."""
    return reconciliation.find_orphan_keys(read_feeds(spark, data_dir), period)


def resent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each load that duplicate earlier rows."""
    return reconciliation.resent_rows(read_feeds(spark, data_dir))


def product_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest purchased product for each unmatched sold product."""
    return identity.product_match_candidates(
        read_sales(spark, data_dir), read_purchases(spark, data_dir)
    )


def vendor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vendor numbers that belong to the same business."""
    return identity.vendor_identity_groups(read_feeds(spark, data_dir))
