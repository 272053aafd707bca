"""Key-based inserts and upserts for the dimension tables and current stock."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskledger.operators.joins import lookup_join
from caskledger.plans.silver import add_dimension_key
from caskledger.storage.layer import Draft, Layer

VENDOR_TABLE = "dim_vendor"
STOCK_TABLE = "current_stock"


def build_new_dimension_rows(
    draft: Draft, dimension: str, key: str, incoming: DataFrame
) -> DataFrame:
    """Return the ``incoming`` rows missing from a dimension, with never-used surrogate keys.

    ``incoming`` must already be deduplicated. Existing rows are not rewritten, so their keys are
    stable and reprocessing them returns no rows.
    """
    if dimension in draft.tables:
        existing = draft.read(dimension).select(incoming.columns)
        incoming = lookup_join(
            incoming, existing, incoming.columns, "left_anti", nulls_match=True
        )
    return add_dimension_key(
        incoming, key, first=track_max_surrogate_key(draft, dimension, key) + 1
    )


def track_max_surrogate_key(draft: Draft, table: str, key: str) -> int:
    """Return the key's high-water mark, persisting it in case its row is deleted later."""
    mark_name = f"last_{key}"
    current_max = (
        draft.read(table).agg(F.max(key)).first()[0] if table in draft.tables else None
    )
    draft.marks[mark_name] = max(current_max or 0, draft.marks.get(mark_name, 0))
    return draft.marks[mark_name]


def insert_new_vendors(layer: Layer, vendors: DataFrame, source: str) -> None:
    """Insert the vendors missing from the dimension, recording the ``source`` they came from."""
    incoming = vendors.select("vendor_number", "vendor_name").distinct()
    with layer.publish() as draft:
        new_vendors = build_new_dimension_rows(
            draft, VENDOR_TABLE, "vendor_key", incoming
        )
        draft.create_or_append(
            VENDOR_TABLE, new_vendors.withColumn("first_source", F.lit(source))
        )


def merge_stock_count(layer: Layer, stock_counts: DataFrame, date_column: str) -> None:
    """Atomically upsert a full stock count into the current stock.

    Existing IDs are ``updated`` and new ones ``inserted``. IDs missing from the count are
    ``zeroed`` and keep their price and date. Counts are deduplicated per ID by latest date, then
    highest quantity.
    """
    count_struct = F.struct(F.col(date_column).alias("counted_on"), "on_hand", "price")
    latest_counts = (
        stock_counts.filter(F.col("inventory_id").isNotNull())
        .groupBy("inventory_id")
        .agg(F.max(count_struct).alias("new"))
    )
    new, old = F.col("new"), F.col("old")
    action = (
        F.when(new.isNull(), "zeroed")
        .when(old.isNull(), "inserted")
        .otherwise("updated")
    )
    with layer.publish() as draft:
        if STOCK_TABLE in draft.tables:
            old_struct = F.struct("counted_on", "on_hand", "price").alias("old")
            existing = draft.read(STOCK_TABLE).select("inventory_id", old_struct)
            combined = latest_counts.join(existing, "inventory_id", "full")
        else:
            combined = latest_counts.withColumn("old", F.lit(None))
        merged = combined.select(
            "inventory_id",
            F.coalesce(new["on_hand"], F.lit(0)).alias("on_hand"),
            F.coalesce(new, old)["price"].alias("price"),
            F.coalesce(new, old)["counted_on"].alias("counted_on"),
            action.alias("action"),
        )
        draft.replace(STOCK_TABLE, merged)
