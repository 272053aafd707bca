"""Registry of the queries and streaming jobs exposed by the CLI, keyed by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from caskledger.analytics import queries as analytics
from caskledger.incremental import queries as incremental
from caskledger.models import queries as models
from caskledger.plans import queries as plans
from caskledger.quality import queries as quality
from caskledger.sources.tables import read_table
from caskledger.storage.layer import Layer
from caskledger.streaming import controls, loading, positions
from caskledger.streaming.runtime import read_landing

Query = Callable[[SparkSession, str], DataFrame]


@dataclass(frozen=True)
class Stream:
    """A streaming job with its streaming (``arriving``) and static (``fixed``) source tables."""

    job: Callable[..., StreamingQuery]
    arriving: tuple[str, ...]
    fixed: tuple[str, ...] = ()
    fills_bronze: bool = False

    def start(
        self,
        landing_dir: str,
        layer: Layer,
        trigger_interval: str | None,
        batch_bytes: int | None,
    ) -> StreamingQuery:
        """Start or resume the job on the source tables in the landing directory."""
        spark = layer.spark
        tables = {name: read_table(spark, landing_dir, name) for name in self.fixed}
        for name in self.arriving:
            tables[name] = read_landing(
                spark, f"{landing_dir}/{name}.parquet", name, batch_bytes
            )
        return self.job(**tables, layer=layer, every=trigger_interval)


def get_job_description(job: Callable) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def _discover_queries(*modules: ModuleType) -> dict[str, Query]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.getmodule(member) is module and not name.startswith("_")
    }


QUERIES = _discover_queries(plans, incremental, quality, analytics, models)

_CSV_SOURCES = ("csv_lines",)
_TRANSACTION_SOURCES = ("retail_sales", "purchases")
STREAMS = {
    "delivery_ingest": Stream(
        loading.ingest_deliveries, _CSV_SOURCES, fills_bronze=True
    ),
    "complete_deliveries": Stream(
        loading.ingest_complete_deliveries, _CSV_SOURCES, fills_bronze=True
    ),
    "sales_load": Stream(loading.load_sales, ("retail_sales",)),
    "dedup_purchases": Stream(loading.load_distinct_purchases, ("purchases",)),
    "daily_store_sales": Stream(positions.keep_daily_store_sales, ("retail_sales",)),
    "stock_position": Stream(
        positions.keep_stock_positions, _TRANSACTION_SOURCES, ("beg_inventory",)
    ),
    "drop_brands": Stream(positions.keep_drop_brands, _TRANSACTION_SOURCES),
    "receipt_invoice_match": Stream(
        controls.match_receipts_to_invoices, ("purchases", "invoice_purchases")
    ),
    "below_cost_alerts": Stream(
        controls.alert_below_cost, ("retail_sales",), ("purchase_prices",)
    ),
}
