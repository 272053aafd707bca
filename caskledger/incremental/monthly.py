"""Sales partitioned by month, so reading or restating a period touches only its partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskledger.functions.dates import month_of
from caskledger.functions.money import sum_money, sum_tax, sum_or_zero
from caskledger.incremental.loads import apply_load_once, merge_totals
from caskledger.operators.joins import union_by_name
from caskledger.plans.silver import append_by_month
from caskledger.storage.layer import Draft, Layer
from caskledger.storage.scratch import materialize

MONTH_COLUMN = "sales_month"
SUMMARY_TABLE = "monthly_sales"

_SUMMARY_GRAIN = [MONTH_COLUMN, "store", "brand"]


def write_partitioned_by_month(layer: Layer, fact_sales: DataFrame) -> None:
    """Publish ``fact_sales`` with one partition per month and one for undated sales."""
    with layer.publish() as draft:
        draft.drop("fact_sales")
        append_by_month(draft, "fact_sales", fact_sales, "sales_date", MONTH_COLUMN)


def partition_totals(fact_sales: DataFrame) -> DataFrame:
    """Compute control totals and the date range for each partition of the sales fact table."""
    return fact_sales.groupBy(MONTH_COLUMN).agg(
        F.count("*").alias("row_count"),
        sum_or_zero("sales_quantity").alias("units"),
        sum_money("sales_dollars").alias("revenue"),
        sum_tax("excise_tax").alias("excise_tax"),
        F.min("sales_date").alias("first_date"),
        F.max("sales_date").alias("last_date"),
    )


def merge_into_summary(layer: Layer, load: str, sales: DataFrame) -> bool:
    """Idempotently merge a load of valid sales lines into the summary by month, store and brand.

    Only the partitions for months present in the load are read and rewritten.
    """
    incoming = (
        sales.withColumn(MONTH_COLUMN, month_of("sales_date"))
        .groupBy(_SUMMARY_GRAIN)
        .agg(
            F.count("*").alias("row_count"), sum_money("sales_dollars").alias("revenue")
        )
    )

    def update_summary(draft: Draft) -> None:
        # Rebalancing coalesces a small month into one file and splits a large one across tasks.
        if SUMMARY_TABLE not in draft.tables:
            draft.replace(
                SUMMARY_TABLE,
                incoming.hint("rebalance", MONTH_COLUMN),
                partition_by=MONTH_COLUMN,
            )
            return
        deltas = materialize(incoming)
        # Only one row per month is collected. Use strings, as Spark dates can exceed Python's range.
        month = F.coalesce(F.col(MONTH_COLUMN).cast("string"), F.lit("undated"))
        is_affected = month.isin(
            [value for (value,) in deltas.select(month).distinct().collect()]
        )
        merged = merge_totals(
            draft.read(SUMMARY_TABLE).filter(is_affected), deltas, _SUMMARY_GRAIN
        )
        draft.replace_partitions(SUMMARY_TABLE, merged.hint("rebalance", MONTH_COLUMN))

    return apply_load_once(layer, load, update_summary)


def compare_summary_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two versions of the summary, labeling each month as new, restated or unchanged."""

    def select_metrics(summary: DataFrame, suffix: str) -> DataFrame:
        return summary.selectExpr(
            MONTH_COLUMN, f"row_count AS rows_{suffix}", f"revenue AS revenue_{suffix}"
        )

    state = (
        F.when(F.col("rows_before") == 0, "new")
        .when(F.col("rows_after") > F.col("rows_before"), "restated")
        .otherwise("unchanged")
    )
    return (
        union_by_name(select_metrics(before, "before"), select_metrics(after, "after"))
        .groupBy(MONTH_COLUMN)
        .agg(
            sum_or_zero("rows_before").alias("rows_before"),
            sum_money("revenue_before").alias("revenue_before"),
            sum_or_zero("rows_after").alias("rows_after"),
            sum_money("revenue_after").alias("revenue_after"),
        )
        .withColumn("state", state)
    )
