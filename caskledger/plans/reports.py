"""Define the six ranked profit reports and export them to a reports directory."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskledger.operators.joins import union_by_name
from caskledger.schemas import PRODUCT_KEYS
from caskledger.session import run_concurrently
from caskledger.storage.layer import Snapshot
from caskledger.storage.outputs import OutputFolder

log = logging.getLogger(__name__)

_METRIC_COLUMNS = (
    "total_revenue",
    "total_cogs",
    "gross_profit",
    "gross_margin_pct",
    "total_qty_sold",
)


@dataclass(frozen=True)
class Grain:
    """The grain of a report: its gold table, output columns and tie-breaker columns."""

    table: str
    columns: tuple[str, ...]
    tie_breakers: tuple[str, ...]


PRODUCTS = Grain(
    "product_pnl",
    (*PRODUCT_KEYS, "vendor_name", *_METRIC_COLUMNS),
    (*PRODUCT_KEYS, "vendor_name"),
)
BRANDS = Grain(
    "brand_pnl", ("brand", "vendor_name", *_METRIC_COLUMNS, "distinct_skus"), ("brand",)
)


@dataclass(frozen=True)
class Thresholds:
    """Minimum units sold to qualify for a report, and the row limit for top-N reports."""

    product_units: int = 100
    brand_units: int = 200
    top: int = 10


DEFAULT_THRESHOLDS = Thresholds()


@dataclass(frozen=True)
class Report:
    """A ranking of the top N rows by a positive measure.

    With ``losses``, the report instead lists all rows with a negative measure in ascending order.
    """

    name: str
    title: str
    grain: Grain
    measure: str = "gross_profit"
    losses: bool = False

    def condition(self, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> str:
        """Return the SQL predicate that selects qualifying rows from the grain's table."""
        min_units = (
            thresholds.product_units
            if self.grain == PRODUCTS
            else thresholds.brand_units
        )
        return f"({self.measure} {'<' if self.losses else '>'} 0 AND total_qty_sold >= {min_units:d})"

    def sql(self, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> str:
        """Return the report's view definition, with a ``{source}`` placeholder for the table."""
        direction, limit = (
            ("ASC", "ALL") if self.losses else ("DESC", f"{thresholds.top:d}")
        )
        tie_breakers = ", ".join(
            f"{column} NULLS LAST" for column in self.grain.tie_breakers
        )
        return (
            f"SELECT {', '.join(self.grain.columns)} FROM {{source}}"
            f" WHERE {self.condition(thresholds)}"
            f" ORDER BY {self.measure} {direction}, {tie_breakers} LIMIT {limit}"
        )

    def run(
        self, pnl: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
    ) -> DataFrame:
        """Run the report query against the grain's P&L table."""
        return pnl.sparkSession.sql(self.sql(thresholds), source=pnl)


_MARGIN = "gross_margin_pct"

# The six reports and their display titles, in export order.
TOP_PRODUCTS_PROFIT = Report(
    "top_products_profit", "Top 10 Products by Profit", PRODUCTS
)
TOP_PRODUCTS_MARGIN = Report(
    "top_products_margin", "Top 10 Products by Margin", PRODUCTS, _MARGIN
)
TOP_BRANDS_PROFIT = Report("top_brands_profit", "Top 10 Brands by Profit", BRANDS)
TOP_BRANDS_MARGIN = Report(
    "top_brands_margin", "Top 10 Brands by Margin", BRANDS, _MARGIN
)
DROP_PRODUCTS = Report(
    "drop_products", "Drop Candidates (Products)", PRODUCTS, losses=True
)
DROP_BRANDS = Report("drop_brands", "Drop Candidates (Brands)", BRANDS, losses=True)
REPORTS = (
    TOP_PRODUCTS_PROFIT,
    TOP_PRODUCTS_MARGIN,
    TOP_BRANDS_PROFIT,
    TOP_BRANDS_MARGIN,
    DROP_PRODUCTS,
    DROP_BRANDS,
)


def export(
    gold: Snapshot,
    reports: OutputFolder,
    file_format: str = "parquet",
    thresholds: Thresholds | None = None,
) -> Sequence[Report]:
    """Write each report in ranked order to its own fixed directory, overwriting previous output.

    Without ``thresholds``, read the gold views, which use the thresholds gold was built with. A
    failed report does not stop the others; its output is one row with a single ``error`` column.
    Return the reports that failed.
    """

    def build_report(report: Report) -> DataFrame:
        if thresholds:
            return report.run(gold.read(report.grain.table), thresholds)
        return gold.read(report.name)

    def write_report(report: Report) -> bool:
        try:
            reports.write(report.name, build_report(report), file_format)
        except Exception as error:
            log.warning("report '%s' failed: %s", report.title, error)
            message = F.lit(str(error) or repr(error)).alias("error")
            error_df = reports.spark.range(1, numPartitions=1).select(message)
            reports.write(report.name, error_df, file_format)
            return False
        log.info("%s: %s", report.title, reports.folder / report.name)
        return True

    succeeded = run_concurrently(reports.spark, write_report, REPORTS)
    return [report for report, ok in zip(REPORTS, succeeded) if not ok]


def read_exported_rows(reports: OutputFolder) -> DataFrame:
    """Union the six exported reports, labeling rows by title. Raise if any report failed."""
    report_dfs = [
        reports.read(report.name).select(
            F.lit(report.title).alias("report"), *report.grain.columns
        )
        for report in REPORTS
    ]
    return union_by_name(*report_dfs)


def export_status(reports: OutputFolder) -> DataFrame:
    """Return each export's status (``ok`` or ``error``), row and column counts, and error text."""

    def get_status(report: Report) -> DataFrame:
        report_df = reports.read(report.name)
        failed = report_df.columns == ["error"]
        return report_df.agg(
            F.lit(report.title).alias("report"),
            F.lit("error" if failed else "ok").alias("status"),
            F.count("*").alias("row_count"),
            F.lit(len(report_df.columns)).alias("column_count"),
            (F.max("error") if failed else F.lit(None).cast("string")).alias("error"),
        )

    return union_by_name(*map(get_status, REPORTS))
