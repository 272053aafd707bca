"""Streaming ingestion of feeds, as an alternative to a full refresh."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caskledger.plans import silver
from caskledger.schemas import FEED_SCHEMAS
from caskledger.storage.layer import Draft, Layer
from caskledger.streaming.admission import admit
from caskledger.streaming.runtime import start_publishing


def ingest_deliveries(
    csv_lines: DataFrame, layer: Layer, every: str | None = None
) -> StreamingQuery:
    """Validate incoming files and append those that pass to the six bronze tables.

    A delivery's files may arrive in different micro-batches. A file with a recorded outcome is
    never reloaded, so a corrected file must be sent under a new delivery id.
    """
    return start_publishing(
        csv_lines, layer, partial(admit, complete_only=False), every
    )


def ingest_complete_deliveries(
    csv_lines: DataFrame, layer: Layer, every: str | None = None
) -> StreamingQuery:
    """Append a delivery to bronze once all six of its files have arrived and passed validation.

    This ensures profit is never computed from a store's sales without its purchases.
    """
    return start_publishing(csv_lines, layer, partial(admit, complete_only=True), every)


def load_sales(
    retail_sales: DataFrame, layer: Layer, every: str | None = None
) -> StreamingQuery:
    """Append all incoming rows to ``retail_sales`` and the valid ones to ``fact_sales``.

    Both tables and the next available ``sale_id`` are committed atomically, so ids stay unique.
    """

    def load_batch(draft: Draft, batch: DataFrame) -> None:
        first_id = draft.marks.get("next_sale_id", 1)
        new_sales = draft.create_or_append("retail_sales", batch)
        new_facts = draft.create_or_append(
            "fact_sales", silver.fact_sales(new_sales, first_id)
        )
        draft.marks["next_sale_id"] = first_id + new_facts.count()

    return start_publishing(retail_sales, layer, load_batch, every)


def load_distinct_purchases(
    purchases: DataFrame, layer: Layer, every: str | None = None
) -> StreamingQuery:
    """Deduplicate purchase lines across micro-batches and append new ones to ``purchases``.

    ``dropDuplicates`` would shuffle every duplicate of a line to one task, whereas an aggregation
    combines them map-side. A line is new if its earliest and latest batch timestamps are equal.
    """
    new_purchases = (
        purchases.withColumn("batch_time", F.current_timestamp())
        .groupBy(FEED_SCHEMAS["purchases"].names)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    return start_publishing(
        new_purchases,
        layer,
        lambda draft, batch: draft.create_or_append("purchases", batch),
        every,
    )
