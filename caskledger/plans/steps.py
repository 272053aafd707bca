"""The three refresh steps. Each step reads the persisted output of the previous one."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskledger.functions.dates import TRADING_YEAR, Period
from caskledger.functions.money import sum_money
from caskledger.incremental.warehouse import Warehouse
from caskledger.operators.joins import union_by_name
from caskledger.plans import bronze, reports
from caskledger.plans.gold import publish_gold
from caskledger.plans.reports import DEFAULT_THRESHOLDS, Thresholds
from caskledger.plans.silver import publish_silver
from caskledger.schemas import FEED_SCHEMAS
from caskledger.sources.tables import LOADED_AT
from caskledger.storage.layer import Layer, Snapshot
from caskledger.storage.outputs import OutputFolder

log = logging.getLogger(__name__)

STEPS = ("ingest", "transform", "report")


def transform(
    feeds: Mapping[str, DataFrame],
    silver: Layer,
    gold: Layer,
    period: Period = TRADING_YEAR,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    load: str | None = None,
    by_month: bool = False,
) -> None:
    """Publish silver, then gold. If gold fails, the new silver and previous gold stay published.

    ``load`` identifies the bronze state. A retry of the same load after such a failure resumes
    from the published silver; otherwise both layers are rebuilt.
    """
    silver_snapshot = silver.snapshot()
    is_gold_stale = (
        gold.snapshot().marks.get("silver_version") != silver_snapshot.version
    )
    if load and silver_snapshot.marks.get("built_from") == load and is_gold_stale:
        log.info("silver already holds this load; going on with gold")
    else:
        publish_silver(feeds, silver, period, load=load, by_month=by_month)
    publish_gold(silver.snapshot(), gold, thresholds)


def revenue_by_table(silver: Snapshot, gold: Snapshot) -> DataFrame:
    """Return row counts and revenue for ``fact_sales`` and both gold tables to detect stale gold."""

    def compute_totals(snapshot: Snapshot, table: str, revenue_col: str) -> DataFrame:
        return snapshot.read(table).agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            sum_money(revenue_col).alias("revenue"),
        )

    return union_by_name(
        compute_totals(silver, "fact_sales", "sales_dollars"),
        compute_totals(gold, "product_pnl", "total_revenue"),
        compute_totals(gold, "brand_pnl", "total_revenue"),
    )


@dataclass(frozen=True)
class RefreshPipeline:
    """A full refresh that loads the CSV files in ``data_dir`` into a warehouse and exports reports.

    Without ``thresholds``, the transform step uses the defaults and the report step uses the
    thresholds gold was built with.
    """

    spark: SparkSession
    data_dir: str | None
    warehouse_dir: str
    reports_dir: str
    period: Period = TRADING_YEAR
    thresholds: Thresholds | None = None
    report_format: str = "parquet"
    by_month: bool = False

    def warehouse(self) -> Warehouse:
        return Warehouse.at(
            self.spark,
            self.warehouse_dir,
            self.period,
            self.thresholds or DEFAULT_THRESHOLDS,
        )

    def reports(self) -> OutputFolder:
        return OutputFolder(self.spark, self.reports_dir)

    def run(self, step: str = "all") -> None:
        """Run one step or all three; a failure propagates and skips the remaining steps."""
        if step not in (*STEPS, "all"):
            raise ValueError(f"unknown step: {step}")
        for name, run_step in zip(STEPS, (self.ingest, self.transform, self.report)):
            if step in (name, "all"):
                log.info("step %s started", name)
                run_step()
                log.info("step %s finished", name)

    def ingest(self) -> None:
        bronze.ingest(self.data_dir, self.warehouse().bronze)

    def transform(self) -> None:
        """Rebuild silver and gold; where bronze is built from named loads, have them catch up."""
        warehouse = self.warehouse()
        if warehouse.journal():
            warehouse.catch_up()
            return
        bronze_snapshot = warehouse.bronze.snapshot()
        feeds = {feed: bronze_snapshot.read(feed) for feed in FEED_SCHEMAS}
        bronze_state = f"bronze of {bronze_snapshot.marks.get(LOADED_AT)}, version {bronze_snapshot.version}"
        load_id = f"{bronze_state}, {self.period}, by month: {self.by_month}"
        transform(
            feeds,
            warehouse.silver,
            warehouse.gold,
            self.period,
            warehouse.thresholds,
            load_id,
            self.by_month,
        )

    def report(self) -> None:
        gold = self.warehouse().gold.snapshot()
        reports.export(gold, self.reports(), self.report_format, self.thresholds)
