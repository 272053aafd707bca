"""Streaming aggregates: daily store sales, book stock and unprofitable brands.

The inputs are streams of bronze rows. Late data is always included, so no job sets a watermark.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caskledger.analytics.stock import stock_movements, opening_stock
from caskledger.functions.money import sum_money, sum_tax, sum_or_zero
from caskledger.incremental.pnl import prepare_bronze_lines, merge_lines
from caskledger.operators.joins import union_by_name
from caskledger.plans.reports import DROP_BRANDS
from caskledger.plans.silver import valid_purchases, valid_sales
from caskledger.storage.layer import Draft, Layer
from caskledger.streaming.runtime import start_publishing, upsert


def keep_daily_store_sales(
    retail_sales: DataFrame,
    layer: Layer,
    late_after_days: int = 7,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each store's daily totals, with late-arrival subtotals, into ``store_days``."""
    keys = ["store", "sales_date"]
    is_late = F.datediff("load_date", "sales_date") > late_after_days
    totals = (
        valid_sales(retail_sales)
        .groupBy(keys)
        .agg(
            F.count("*").alias("row_count"),
            sum_or_zero("sales_quantity").alias("units"),
            sum_money("sales_dollars").alias("revenue"),
            sum_tax("excise_tax").alias("excise_tax"),
            F.count_if(is_late).alias("late_rows"),
            sum_money(F.when(is_late, F.col("sales_dollars"))).alias("late_revenue"),
        )
    )
    return start_publishing(
        totals,
        layer,
        lambda draft, batch: upsert(draft, "store_days", batch, keys),
        every,
    )


def keep_stock_positions(
    beg_inventory: DataFrame,
    retail_sales: DataFrame,
    purchases: DataFrame,
    layer: Layer,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the book stock for each inventory id into ``stock_positions``.

    The static opening stock is saved on the first run and read as a third stream. It enters the
    aggregation state once, which avoids a stream-static join in every micro-batch.
    """
    if "opening_stock" not in layer.snapshot().tables:
        with layer.publish() as draft:
            draft.replace("opening_stock", opening_stock(beg_inventory))
    snapshot = layer.snapshot()
    reader = layer.spark.readStream.schema(snapshot.read("opening_stock").schema)
    opening_stream = reader.parquet(*snapshot.paths("opening_stock"))

    keys = ["inventory_id"]
    positions = (
        union_by_name(
            opening_stream,
            stock_movements(valid_sales(retail_sales), valid_purchases(purchases)),
        )
        .groupBy(keys)
        .agg(
            sum_or_zero("opening").alias("opening"),
            sum_or_zero("received").alias("received"),
            sum_or_zero("sold").alias("sold"),
            (
                sum_or_zero("opening") + sum_or_zero("received") - sum_or_zero("sold")
            ).alias("on_hand"),
            F.max("day").alias("last_movement"),
        )
    )
    return start_publishing(
        positions,
        layer,
        lambda draft, batch: upsert(draft, "stock_positions", batch, keys),
        every,
    )


def keep_drop_brands(
    retail_sales: DataFrame,
    purchases: DataFrame,
    layer: Layer,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``drop_brands`` report over all data so far, adding and removing brands.

    Each micro-batch is read once and merged into stored totals, rewriting only affected buckets.
    """

    def update_report(draft: Draft, batch: DataFrame) -> None:
        merge_lines(draft, batch)
        draft.replace(DROP_BRANDS.name, DROP_BRANDS.run(draft.read("brand_pnl")))

    return start_publishing(
        prepare_bronze_lines(retail_sales, purchases), layer, update_report, every
    )
