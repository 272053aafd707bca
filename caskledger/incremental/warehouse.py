"""Incrementally loaded warehouse with support for rolling back bad loads.

Bronze records loads and rollbacks in a numbered journal. Silver and gold each commit their journal
offset atomically with their tables. A run can therefore fail at any point: no layer is left
partially updated, and the next run resumes from the committed state.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from posixpath import basename

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from caskledger.errors import TableError
from caskledger.functions.dates import TRADING_YEAR, Period
from caskledger.functions.money import sum_money
from caskledger.incremental import pnl
from caskledger.incremental.master_data import (
    track_max_surrogate_key,
    build_new_dimension_rows,
)
from caskledger.operators.joins import lookup_join, union_by_name
from caskledger.plans import gold, silver
from caskledger.plans.reports import REPORTS, DEFAULT_THRESHOLDS, Thresholds
from caskledger.plans.silver import FACT_PARTITION_COLUMNS, append_by_month
from caskledger.schemas import DAILY_FEEDS, FEED_SCHEMAS, table_schema
from caskledger.session import run_concurrently
from caskledger.storage.layer import Draft, Layer, Snapshot
from caskledger.storage.outputs import OutputFolder

log = logging.getLogger(__name__)

_JOURNAL = "journal"
_CHANGES_PROCESSED_KEY = "changes_followed"
_SETTINGS_KEY = "settings"
# Journal sequence number of the load that ingested a bronze row.
_LOAD_NO = "load_no"

# Silver table -> (surrogate key, source feed, row builder).
_FACTS = {
    "fact_sales": ("sale_id", "retail_sales", silver.fact_sales),
    "fact_purchases": ("purchase_id", "purchases", silver.fact_purchases),
}
_DIMENSIONS = {
    "dim_vendor": ("vendor_key", "purchases", silver.vendors),
    "dim_store": ("store_key", "beg_inventory", silver.stores),
    "dim_product": ("product_key", "purchase_prices", silver.products),
}
_INVENTORY_TABLES = ("beg_inventory", "end_inventory")
# Month-partitioned table -> (source date column, partition column).
_MONTH_PARTITION_COLUMNS = (
    dict.fromkeys(DAILY_FEEDS, ("load_date", "load_month")) | FACT_PARTITION_COLUMNS
)


@dataclass(frozen=True)
class Warehouse:
    """Bronze, silver and gold layers, updated incrementally. Surrogate keys never change."""

    bronze: Layer
    silver: Layer
    gold: Layer
    period: Period = TRADING_YEAR
    thresholds: Thresholds = DEFAULT_THRESHOLDS

    @classmethod
    def at(
        cls, spark: SparkSession, path: str, *settings: Period | Thresholds
    ) -> "Warehouse":
        layers = (
            Layer(spark, f"{path}/{name}") for name in ("bronze", "silver", "gold")
        )
        return cls(*layers, *settings)

    def journal(self) -> list[dict]:
        """Return the entries: a ``load`` name or ``withdrawn`` date range, and ``rows`` per table."""
        return self.bronze.snapshot().marks.get(_JOURNAL, [])

    def apply_load(self, name: str, feeds: Mapping[str, DataFrame]) -> None:
        """Load the given feeds into all layers. Idempotent on the load name."""
        if any(change.get("load") == name for change in self._own_journal()):
            log.info("load %s is already in bronze", name)
        else:
            with self.bronze.publish() as draft:
                row_counts = _append_load(draft, feeds)
                draft.marks.setdefault(_JOURNAL, []).append(
                    {"load": name, "rows": row_counts}
                )
            for feed, count in row_counts.items():
                log.info("load %s, %s: %d rows loaded", name, feed, count)
        self.catch_up()

    def withdraw(self, date_range: Period) -> None:
        """Delete rows with a ``load_date`` within ``date_range`` from all layers."""
        snapshot = self.bronze.snapshot()
        partition_counts = _count_loaded_rows(
            snapshot, DAILY_FEEDS if self._own_journal() else (), date_range
        )
        if not any(partition_counts.values()):
            log.info(
                "bronze has no rows loaded from %s to %s",
                date_range.first,
                date_range.last,
            )
        else:
            with self.bronze.publish() as draft:
                if draft.version != snapshot.version:
                    raise TableError(
                        "another job changed it while the loads were being looked up"
                    )
                deleted_counts = _delete_loaded_rows(
                    draft, partition_counts, date_range
                )
                dates = [date_range.first.isoformat(), date_range.last.isoformat()]
                draft.marks[_JOURNAL].append(
                    {"withdrawn": dates, "rows": deleted_counts}
                )
        self.catch_up()

    def catch_up(self) -> None:
        """Apply pending bronze changes and the current settings to silver, then gold."""
        bronze = self.bronze.snapshot()
        journal = bronze.marks.get(_JOURNAL, [])

        def update_silver(draft: Draft, offset: int) -> None:
            for sequence_no, change in enumerate(journal[offset:], offset + 1):
                if "load" in change:
                    _append_to_silver(draft, bronze, sequence_no, change["rows"])
                else:
                    _withdraw_from_silver(draft, bronze, change["withdrawn"])
            if draft.marks.get(_SETTINGS_KEY) != str(self.period):
                draft.replace(
                    "dim_date", silver.dim_date(draft.layer.spark, self.period)
                )

        def update_gold(draft: Draft, offset: int) -> None:
            if any("withdrawn" in change for change in journal[offset:]):
                # Max aggregates cannot be retracted, so recompute the totals from silver.
                draft.clear()
            if journal[offset:]:
                _merge_into_gold(draft, self.silver.snapshot())
            gold.create_report_views(draft, self.thresholds)

        for layer, update, settings in (
            (self.silver, update_silver, self.period),
            (self.gold, update_gold, self.thresholds),
        ):
            checkpoint = {
                _CHANGES_PROCESSED_KEY: len(journal),
                _SETTINGS_KEY: str(settings),
            }
            if journal and not checkpoint.items() <= layer.snapshot().marks.items():
                with layer.publish() as draft:
                    update(draft, draft.marks.get(_CHANGES_PROCESSED_KEY, 0))
                    draft.marks |= checkpoint

    def contents(self, reports: OutputFolder) -> DataFrame:
        """Return row counts, amounts and partition counts per table and report for load sign-off."""

        def summarise(
            layer: str, name: str, df: DataFrame, month_count: int | None = None
        ) -> DataFrame:
            amount_cols = [
                c
                for c in ("sales_dollars", "dollars", "gross_profit")
                if c in df.columns
            ]
            return df.agg(
                F.lit(layer).alias("layer"),
                F.lit(name).alias("object_name"),
                F.count("*").alias("row_count"),
                sum_money(amount_cols[0] if amount_cols else F.lit(0)).alias("amount"),
                F.lit(month_count).cast("long").alias("month_count"),
            )

        bronze, silver_snapshot, gold_snapshot = (
            layer.snapshot() for layer in (self.bronze, self.silver, self.gold)
        )
        month_counts = {
            fact: len(set(map(basename, silver_snapshot.paths(fact))))
            for fact in _FACTS
        }
        return union_by_name(
            *(summarise("bronze", feed, bronze.read(feed)) for feed in FEED_SCHEMAS),
            *(
                summarise(
                    "silver", name, silver_snapshot.read(name), month_counts.get(name)
                )
                for name in silver_snapshot.tables
            ),
            *(
                summarise("gold", name, gold_snapshot.read(name))
                for name in ("product_pnl", "brand_pnl")
            ),
            *(
                summarise("report", report.name, reports.read(report.name))
                for report in REPORTS
            ),
        )

    def _own_journal(self) -> list[dict]:
        if self.bronze.version() and not self.journal():
            raise TableError(
                f"{self.bronze.folder.path} was not built from named loads"
            )
        return self.journal()


def _append_and_count(draft: Draft, table: str, df: DataFrame) -> int:
    """Append rows to a table, counting them during the write to avoid a second scan."""
    observation = Observation()
    df = df.observe(observation, F.count("*").alias("rows"))
    if table in _MONTH_PARTITION_COLUMNS:
        append_by_month(draft, table, df, *_MONTH_PARTITION_COLUMNS[table])
    else:
        draft.create_or_append(table, df)
    return observation.get["rows"]


def _append_load(draft: Draft, feeds: Mapping[str, DataFrame]) -> dict[str, int]:
    """Append a load to bronze, partitioning daily feeds by load month to keep rollbacks cheap."""
    spark = draft.layer.spark
    load_no = len(draft.marks.get(_JOURNAL, [])) + 1
    if unknown_feeds := sorted(feeds.keys() - FEED_SCHEMAS.keys()):
        raise TableError(f"bronze has no table {', '.join(unknown_feeds)}")

    def append_feed(feed: str) -> int:
        schema = table_schema(feed)
        source_df = (
            feeds[feed] if feed in feeds else spark.createDataFrame([], schema).limit(0)
        )
        bronze_df = source_df.select(schema.names).withColumn(_LOAD_NO, F.lit(load_no))
        return _append_and_count(draft, feed, bronze_df)

    feeds_to_write = [
        feed for feed in FEED_SCHEMAS if feed in feeds or feed not in draft.tables
    ]
    return dict(
        zip(feeds_to_write, run_concurrently(spark, append_feed, feeds_to_write))
    )


def _append_to_silver(
    draft: Draft, bronze: Snapshot, load_no: int, row_counts: dict[str, int]
) -> None:
    """Apply one load to the silver tables whose source feeds received rows."""

    def read_increment(feed: str) -> DataFrame:
        return bronze.read(feed).filter(F.col(_LOAD_NO) == load_no)

    def update_table(table: str) -> None:
        if table in _FACTS:
            key, feed, build_fact = _FACTS[table]
            last_key = draft.marks.get(f"last_{key}", 0)
            fact_df = build_fact(read_increment(feed), last_key + 1, also=["load_date"])
            draft.marks[f"last_{key}"] = last_key + _append_and_count(
                draft, table, fact_df
            )
        elif table in _DIMENSIONS:
            key, feed, build_dimension = _DIMENSIONS[table]
            draft.create_or_append(
                table,
                build_new_dimension_rows(
                    draft, table, key, build_dimension(read_increment(feed))
                ),
            )
        else:
            draft.replace(
                table, silver.fact_inventory(*map(bronze.read, _INVENTORY_TABLES))
            )

    sources = {table: [feed] for table, (_, feed, _) in (_FACTS | _DIMENSIONS).items()}
    sources["fact_inventory"] = _INVENTORY_TABLES
    tables_to_update = [
        t
        for t in sources
        if t not in draft.tables or any(map(row_counts.get, sources[t]))
    ]
    run_concurrently(draft.layer.spark, update_table, tables_to_update)


def _count_loaded_rows(
    snapshot: Snapshot, tables: tuple[str, ...], date_range: Period
) -> dict[str, dict]:
    """Count rows loaded within ``date_range``, keyed by table and month partition (as a string)."""

    def count_by_partition(table: str) -> dict[str | None, int]:
        date_col, partition_col = _MONTH_PARTITION_COLUMNS[table]
        df = snapshot.read(table).filter(date_range.holds("load_date"))
        if date_col == "load_date":
            df = df.filter(
                Period(date_range.first.replace(day=1), date_range.last).holds(
                    partition_col
                )
            )
        # Safe to collect: one row per month.
        return dict(df.groupBy(F.col(partition_col).cast("string")).count().collect())

    return dict(
        zip(tables, run_concurrently(snapshot.layer.spark, count_by_partition, tables))
    )


def _delete_loaded_rows(
    draft: Draft, partition_counts: dict[str, dict], date_range: Period
) -> dict[str, int]:
    """Rewrite the partitions in ``partition_counts`` without rows loaded within ``date_range``."""
    # Unlike a null-safe comparison, this lets Parquet skip row groups with only rows to delete.
    keep_condition = ~date_range.holds("load_date") | F.col("load_date").isNull()

    def delete_from_table(table: str) -> int:
        if partitions := partition_counts[table]:
            partition_value = F.col(draft.tables[table]["partition_by"]).cast("string")
            is_affected = partition_value.isin([*partitions]) | (
                partition_value.isNull() & F.lit(None in partitions)
            )
            draft.replace_partitions(
                table,
                draft.read(table).filter(is_affected & keep_condition),
                also=partitions,
            )
        deleted_count = sum(partitions.values())
        log.info("%s: withdrawing %d rows", table, deleted_count)
        return deleted_count

    return dict(
        zip(
            partition_counts,
            run_concurrently(draft.layer.spark, delete_from_table, partition_counts),
        )
    )


def _withdraw_from_silver(draft: Draft, bronze: Snapshot, dates: list[str]) -> None:
    date_range = Period(*map(date.fromisoformat, dates))
    deleted_counts = _delete_loaded_rows(
        draft, _count_loaded_rows(draft, (*_FACTS,), date_range), date_range
    )
    track_max_surrogate_key(draft, "dim_vendor", "vendor_key")
    dim_vendor = draft.read("dim_vendor")
    source_vendors = silver.vendors(bronze.read("purchases"))
    flagged_df = source_vendors.withColumn("named", F.lit(True))
    observation = Observation()
    joined_df = lookup_join(
        dim_vendor, flagged_df, source_vendors.columns, nulls_match=True
    )
    joined_df = joined_df.observe(
        observation, F.count_if(F.isnull("named")).alias("gone")
    )
    draft.replace("dim_vendor", joined_df.filter("named").drop("named"))
    deleted_counts["dim_vendor"] = observation.get["gone"]
    draft.marks.setdefault("withdrawals", []).append(
        {"withdrawn": dates, "rows": deleted_counts}
    )


def _merge_into_gold(draft: Draft, silver_snapshot: Snapshot) -> None:
    """Merge facts with keys above gold's high-water mark. The scan skips all earlier files."""
    new_facts = []
    for fact, (key, *_) in _FACTS.items():
        new_facts.append(
            silver_snapshot.read(fact).filter(
                F.col(key) > draft.marks.get(f"last_{key}", 0)
            )
        )
        draft.marks[f"last_{key}"] = silver_snapshot.marks[f"last_{key}"]
    pnl.merge_lines(
        draft, pnl.prepare_silver_lines(*new_facts, silver_snapshot.read("dim_vendor"))
    )
