"""Entry points that run the models on a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caskledger.models import demand, freight, loss_risk, stores
from caskledger.plans.inputs import read_purchases, read_sales
from caskledger.plans.queries import brand_pnl
from caskledger.sources.tables import read_table

MID_YEAR = date(2016, 7, 1)
FOURTH_QUARTER_START = date(2016, 10, 1)
FORECAST_ORIGIN = date(2016, 10, 31)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of each product's monthly demand."""
    return demand.price_elasticity(read_sales(spark, data_dir))


def demand_forecast(
    spark: SparkSession, data_dir: str, origin: date = FORECAST_ORIGIN
) -> DataFrame:
    """Return a four-week unit forecast for each brand, alongside actual sales."""
    return demand.demand_forecast(read_sales(spark, data_dir), origin)


def loss_early_warning(
    spark: SparkSession, data_dir: str, known_before: date = MID_YEAR
) -> DataFrame:
    """Predict each product's probability of a full-year loss, by default from first-half data."""
    return loss_risk.loss_early_warning(
        read_sales(spark, data_dir), read_purchases(spark, data_dir), known_before
    )


def expected_freight(
    spark: SparkSession, data_dir: str, new_from: date = FOURTH_QUARTER_START
) -> DataFrame:
    """Predict freight for invoices dated on or after ``new_from``, using earlier invoices."""
    return freight.expected_freight(
        read_table(spark, data_dir, "invoice_purchases"), new_from
    )


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four segments by sales mix."""
    return stores.cluster_stores(read_sales(spark, data_dir))


def assortment_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest five brands per store, profitable in similar stores, to replace drop candidates."""
    return stores.suggest_assortment(
        read_sales(spark, data_dir),
        read_purchases(spark, data_dir),
        read_table(spark, data_dir, "end_inventory"),
        brand_pnl(spark, data_dir),
    )
