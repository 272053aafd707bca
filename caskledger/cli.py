"""Command-line interface for the refresh (default), loads, queries and streaming jobs."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from caskledger.catalog import QUERIES, STREAMS, get_job_description
from caskledger.errors import LedgerError
from caskledger.functions.dates import TRADING_YEAR, Period
from caskledger.plans.reports import DEFAULT_THRESHOLDS, Thresholds
from caskledger.plans.steps import STEPS, RefreshPipeline
from caskledger.session import build_session
from caskledger.sources.tables import read_load
from caskledger.storage.layer import FORMATS, Layer
from caskledger.storage.outputs import OutputFolder
from caskledger.storage.scratch import release_scratch

log = logging.getLogger(__name__)

# Help text for each directory option. ``--data-dir`` falls back to $DATA_DIR, then to ./data.
_DIRECTORY_OPTIONS = {
    "data": "CSV files or deliveries to load",
    "warehouse": "bronze, silver and gold layers",
    "reports": "written reports",
    "landing": "source tables into which new Parquet files land",
}
# CLI flag and help text for each report threshold.
_THRESHOLD_OPTIONS = {
    "top": ("--top", "length of the top lists"),
    "product_units": ("--min-product-units", "units sold to be reported as a product"),
    "brand_units": ("--min-brand-units", "units sold to be reported as a brand"),
}


def parse_arguments(argv: Sequence[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="caskledger",
        description="Turn sales, purchase and stock files into profit reports and analyses.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, summary: str, *directories: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, formatter_class=argparse.ArgumentDefaultsHelpFormatter
        )
        for directory in directories:
            env_var = f"{directory.upper()}_DIR"
            subparser.add_argument(
                f"--{directory}-dir",
                default=os.environ.get(env_var, f"./{directory}"),
                help=f"folder of the {_DIRECTORY_OPTIONS[directory]}; also set by ${env_var}",
            )
        if "reports" in directories:
            _add_report_options(subparser)
        return subparser

    refresh = add_command(
        "refresh", "from CSV to reports (default)", "data", "warehouse", "reports"
    )
    refresh.add_argument(
        "--step", choices=[*STEPS, "all"], default="all", help="what to run"
    )
    refresh.add_argument(
        "--by-month", action="store_true", help="partition the facts by month"
    )

    load = add_command(
        "load", "apply one named load and write the reports", "warehouse", "reports"
    )
    load.add_argument("name", help="a load is applied once per name")
    load.add_argument(
        "--tables-dir", required=True, help="the source tables that the load brings"
    )

    withdraw = add_command(
        "withdraw", "back loads out and write the reports", "warehouse", "reports"
    )
    for bound in ("first", "last"):
        withdraw.add_argument(
            bound, type=date.fromisoformat, help=f"the {bound} load_date to go"
        )

    query = add_command("query", "write the results of queries", "warehouse", "reports")
    query.add_argument(
        "names", nargs="+", choices=QUERIES, metavar="NAME", help="see `list`"
    )
    query.add_argument(
        "--tables-dir", help="source tables to read instead of the bronze layer"
    )
    query.add_argument(
        "--cut-off",
        type=date.fromisoformat,
        help="the day that parts earlier from later rows",
    )

    stream = add_command(
        "stream", "start or resume a streaming job", "landing", "warehouse"
    )
    stream.add_argument("name", choices=STREAMS, metavar="NAME", help="see `list`")
    stream.add_argument(
        "--every", help="keep running, with a batch per interval like '5 minutes'"
    )
    stream.add_argument(
        "--batch-bytes", type=int, metavar="N", help="input per table and batch"
    )

    add_command("list", "name every query and streaming job")

    has_command_or_help = bool(argv) and argv[0] in (
        *subparsers.choices,
        "-h",
        "--help",
    )
    return parser.parse_args(argv if has_command_or_help else ["refresh", *argv])


def run(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a parsed command in the given session and return the exit status."""
    handlers = dict(
        refresh=_run_refresh,
        load=_run_load,
        withdraw=_run_withdraw,
        query=_run_queries,
        stream=_run_stream,
    )
    try:
        handlers[options.command](spark, options)
    except Exception:
        log.exception("the %s failed", options.command)
        return 1
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    options = parse_arguments(sys.argv[1:] if argv is None else argv)
    if options.command == "list":
        _list_jobs()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("caskledger").setLevel(logging.INFO)
    with build_session() as spark:
        try:
            return run(spark, options)
        finally:
            release_scratch()


def _add_report_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--report-format",
        choices=FORMATS,
        default="parquet",
        help="file format to write",
    )
    int_kwargs = {"type": int, "metavar": "N", "default": argparse.SUPPRESS}
    options.add_argument(
        "--year", help=f"trading year, else {TRADING_YEAR.first.year}", **int_kwargs
    )
    for field, (flag, help_text) in _THRESHOLD_OPTIONS.items():
        default = getattr(DEFAULT_THRESHOLDS, field)
        options.add_argument(
            flag, dest=field, help=f"{help_text}, else {default}", **int_kwargs
        )


def _settings_from_options(options: argparse.Namespace) -> dict[type, object]:
    """Return any explicitly specified period, thresholds and cutoff date, keyed by type."""
    args, settings = vars(options), {}
    if "year" in args:
        settings[Period] = Period.year(options.year)
    if thresholds := {
        field: args[field] for field in _THRESHOLD_OPTIONS if field in args
    }:
        settings[Thresholds] = Thresholds(**thresholds)
    if args.get("cut_off"):
        settings[date] = options.cut_off
    return settings


def _build_pipeline(
    spark: SparkSession, options: argparse.Namespace
) -> RefreshPipeline:
    settings = _settings_from_options(options)
    return RefreshPipeline(
        spark,
        vars(options).get("data_dir"),
        options.warehouse_dir,
        options.reports_dir,
        settings.get(Period, TRADING_YEAR),
        settings.get(Thresholds),
        options.report_format,
        vars(options).get("by_month", False),
    )


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    _build_pipeline(spark, options).run(options.step)


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    pipeline = _build_pipeline(spark, options)
    pipeline.warehouse().apply_load(options.name, read_load(spark, options.tables_dir))
    pipeline.report()


def _run_withdraw(spark: SparkSession, options: argparse.Namespace) -> None:
    pipeline = _build_pipeline(spark, options)
    pipeline.warehouse().withdraw(Period(options.first, options.last))
    pipeline.report()


def _run_queries(spark: SparkSession, options: argparse.Namespace) -> None:
    tables_dir = options.tables_dir or f"{options.warehouse_dir}/bronze"
    settings = _settings_from_options(options)
    output = OutputFolder(spark, options.reports_dir)
    query_annotations = {
        name: inspect.get_annotations(QUERIES[name]) for name in options.names
    }
    for type_, value in settings.items():
        if not any(
            type_ in annotations.values() for annotations in query_annotations.values()
        ):
            raise LedgerError(f"none of these queries has any use for {value!r}")
    for name, annotations in query_annotations.items():
        kwargs = {
            key: settings[type_]
            for key, type_ in annotations.items()
            if type_ in settings
        }
        output.write(
            name, QUERIES[name](spark, tables_dir, **kwargs), options.report_format
        )
        log.info("%s: %s", name, output.folder / name)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    stream = STREAMS[options.name]
    layer_subdir = "bronze" if stream.fills_bronze else f"streams/{options.name}"
    layer = Layer(spark, f"{options.warehouse_dir}/{layer_subdir}")
    stream.start(
        options.landing_dir, layer, options.every, options.batch_bytes
    ).awaitTermination()
    log.info("%s is up to date in %s", options.name, layer.folder.path)


def _list_jobs() -> None:
    jobs = {f"query {name}": query for name, query in QUERIES.items()}
    jobs |= {f"stream {name}": stream.job for name, stream in STREAMS.items()}
    for name, job in jobs.items():
        print(f"{name:32}{get_job_description(job)}")
