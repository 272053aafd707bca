"""Sources and exactly-once sinks for the streaming jobs.

A job's checkpoint is stored in its layer's directory to keep the two in sync. A job restarted on
the same layer resumes from that checkpoint. With a trigger interval in ``every`` (such as
``"5 minutes"``) it runs indefinitely; otherwise it processes the available data and stops.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caskledger.schemas import table_schema
from caskledger.storage.layer import Draft, Layer
from caskledger.storage.scratch import passing_scratch

# Rows may arrive arbitrarily late, so state is never evicted and must be stored off-heap. These
# defaults apply unless the session overrides them.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# An upserted table's changelog is compacted once it exceeds this many batches.
COMPACT_AFTER = 16

_LAST_BATCH = "last_batch"


def read_landing(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream a source table from the Parquet files in a landing directory.

    Set ``max_batch_bytes`` to split a backlog into micro-batches of roughly that size.
    """
    reader = spark.readStream.schema(table_schema(table))
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(landing_dir)


def start_publishing(
    stream: DataFrame,
    layer: Layer,
    process_batch: Callable[[Draft, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that publishes one layer version per micro-batch of new or updated rows.

    The batch id is committed with the tables, so replaying a batch is idempotent.
    """

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= layer.snapshot().marks.get(_LAST_BATCH, -1):
            # A replayed batch must still be evaluated for Spark to commit its state store updates.
            batch.write.format("noop").mode("append").save()
            return
        with passing_scratch(layer.spark), layer.publish() as draft:
            process_batch(draft, batch)
            draft.marks[_LAST_BATCH] = batch_id

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(publish_batch)
        .trigger(**trigger)
    )
    with _state_settings(stream.sparkSession):
        return writer.start(checkpointLocation=layer.folder / "_checkpoint")


def upsert(draft: Draft, name: str, changes: DataFrame, keys: Sequence[str]) -> None:
    """Upsert rows into ``name`` by key, at a cost proportional to the size of ``changes``.

    Changes are appended to a changelog, and ``name`` is a view of the latest row per key. The
    changelog is periodically compacted by overwriting it with that view's rows.
    """
    changelog = f"{name}_changes"
    version = F.lit(draft.version + 1)
    draft.create_or_append(changelog, changes.withColumn("_version", version))
    exprs = [
        c if c in keys else f"max_by({c}, _version) AS {c}" for c in changes.columns
    ]
    draft.define_view(
        name,
        changelog,
        f"SELECT {', '.join(exprs)} FROM {{source}} GROUP BY {', '.join(keys)}",
    )
    if len(draft.paths(changelog)) > COMPACT_AFTER:
        draft.replace(changelog, draft.read(name).withColumn("_version", version))


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Apply the state store defaults temporarily, since a query copies its config at startup."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
