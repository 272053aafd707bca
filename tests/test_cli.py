"""Test the command-line interface with synthetic input files."""

import inspect
import os
import subprocess
import sys
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from caskledger import cli
from caskledger.catalog import QUERIES, STREAMS
from caskledger.plans.reports import read_exported_rows
from caskledger.schemas import FEED_SCHEMAS
from caskledger.storage.layer import Layer
from caskledger.storage.outputs import OutputFolder
from tests.support import arrow_table, file_lines, values, write_tables

SALES = """Brand,Description,Size,SalesQuantity,SalesDollars,ExciseTax,SalesDate
1,Gin,1L,200,1000,10,2016-03-07
2,"Rum, dark",1L,300,100,0,2016-03-08
"""
EQUIVALENT_SALES = """ SALES_DATE,Excise Tax,Sales Dollars,Sales Quantity,Size,Description,Brand
3/7/2016,10,1e3,200.0,"1L", Gin ,1
3/8/2016,0,100,300,1L,"Rum, dark",2
"""
PURCHASES = """Brand,Description,Size,Quantity,Dollars,VendorNumber,VendorName
1,Gin,1L,200,400,7,Acme
2,"Rum, dark",1L,300,150,7,Acme
"""


@pytest.fixture
def run(spark, tmp_path):
    def run_step(step: str, *extra_args: str, data: str = "data") -> int:
        folders = {"data": data, "warehouse": "warehouse", "reports": "reports"}
        options = [f"--{kind}-dir={tmp_path / name}" for kind, name in folders.items()]
        return cli.run(
            spark, cli.parse_arguments(["--step", step, *options, *extra_args])
        )

    return run_step


@pytest.fixture
def command(spark, tmp_path, monkeypatch):
    """Return a CLI runner with all directories configured through environment variables."""
    for name in ("data", "warehouse", "reports", "landing"):
        monkeypatch.setenv(f"{name.upper()}_DIR", str(tmp_path / name))
    return lambda *args: cli.run(spark, cli.parse_arguments(args))


def read_report_rows(spark, tmp_path) -> list[tuple]:
    exported_df = read_exported_rows(OutputFolder(spark, str(tmp_path / "reports")))
    return values(exported_df, "report", "brand", "vendor_name", "gross_profit")


EXPECTED = [
    ("Drop Candidates (Brands)", 2, "Acme", Decimal(-50)),
    ("Drop Candidates (Products)", 2, "Acme", Decimal(-50)),
    ("Top 10 Brands by Margin", 1, "Acme", Decimal(590)),
    ("Top 10 Brands by Profit", 1, "Acme", Decimal(590)),
    ("Top 10 Products by Margin", 1, "Acme", Decimal(590)),
    ("Top 10 Products by Profit", 1, "Acme", Decimal(590)),
]


def test_query_accepts_year_and_rejects_unsupported_options(tmp_path, command):
    tables_dir = write_tables(
        tmp_path / "tables", retail_sales=[{"sales_date": "2017-05-01"}]
    )
    assert (
        command("query", "store_daily_trend", "--tables-dir", tables_dir, "--year=2017")
        == 0
    )
    assert pq.read_table(tmp_path / "reports" / "store_daily_trend").num_rows == 365
    assert (
        command(
            "query", "store_pnl", "--tables-dir", tables_dir, "--cut-off=2017-01-01"
        )
        == 1
    )


def test_named_loads_build_a_persistent_warehouse(tmp_path, command):
    def read_revenue() -> list[Decimal]:
        report = pq.read_table(tmp_path / "reports" / "top_brands_profit")
        return report["total_revenue"].to_pylist()

    for load_date in ("2016-03-08", "2016-04-08", "2016-04-08"):
        sale = {"load_date": load_date, "sales_quantity": 200}
        tables_dir = write_tables(tmp_path / load_date, retail_sales=[sale])
        assert command("load", load_date, "--tables-dir", tables_dir) == 0
    assert command("--step=transform") == command("--step=report") == 0
    assert read_revenue() == [20]
    assert (
        command("--step=transform", "--min-brand-units=401")
        == command("--step=report")
        == 0
    )
    assert read_revenue() == []
    assert command("withdraw", "2016-03-01", "2016-03-31") == 0
    assert read_revenue() == [10]


def test_streamed_deliveries_appear_in_reports(spark, tmp_path, command):
    landing_dir = tmp_path / "landing" / "csv_lines.parquet"
    landing_dir.mkdir(parents=True)
    csv_by_feed = dict.fromkeys(FEED_SCHEMAS, "Brand") | {
        "retail_sales": SALES,
        "purchases": PURCHASES,
    }
    files = [
        file_lines(1, feed, *text.splitlines()) for feed, text in csv_by_feed.items()
    ]
    for batch in range(2):
        pq.write_table(
            arrow_table("csv_lines", sum(files[batch::2], [])), landing_dir / f"{batch}"
        )
    assert command("stream", "complete_deliveries", "--batch-bytes=1") == 0
    assert Layer(spark, str(tmp_path / "warehouse" / "bronze")).version() == 2
    assert command("--step=transform") == command("--step=report") == 0
    assert read_report_rows(spark, tmp_path) == EXPECTED


def test_restarted_stream_processes_only_new_files(spark, tmp_path):
    landing_dir = tmp_path / "landing" / "retail_sales.parquet"
    landing_dir.mkdir(parents=True)
    dir_options = [
        f"--{name}-dir={tmp_path / name}" for name in ("landing", "warehouse")
    ]
    for i in range(2):
        pq.write_table(arrow_table("retail_sales", [{}]), landing_dir / f"{i}.parquet")
        assert (
            cli.run(spark, cli.parse_arguments(["stream", "sales_load", *dir_options]))
            == 0
        )
    layer = Layer(spark, str(tmp_path / "warehouse" / "streams" / "sales_load"))
    assert values(layer.read("fact_sales"), "sale_id") == [(1,), (2,)]


@pytest.mark.parametrize("stream", STREAMS.values(), ids=STREAMS)
def test_stream_inputs_match_job_signature(stream):
    arg_names = {*stream.arriving, *stream.fixed, "layer", "every"}
    inspect.signature(stream.job).bind(**dict.fromkeys(arg_names))


def test_list_prints_every_job_with_a_description(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[1] for line in lines] == [*QUERIES, *STREAMS]
    assert all(line.endswith(".") for line in lines)


def test_failed_step_skips_downstream_steps(tmp_path, run):
    assert run("all") == 1
    assert run("transform") == 1
    assert not (tmp_path / "reports").exists()


def test_directory_precedence_is_options_then_environment_then_defaults(monkeypatch):
    monkeypatch.setenv("DATA_DIR", "/from/environment")
    monkeypatch.setenv("WAREHOUSE_DIR", "/from/environment")
    monkeypatch.delenv("REPORTS_DIR", raising=False)
    options = cli.parse_arguments(["--warehouse-dir", "/from/option"])
    assert (options.step, options.warehouse_dir) == ("all", "/from/option")
    assert (options.data_dir, options.reports_dir) == ("/from/environment", "./reports")


def test_process_exits_with_status_1_on_failure(tmp_path):
    environment = os.environ | {"PYTHONPATH": str(Path(cli.__file__).parents[1])}
    command = [sys.executable, "-m", "caskledger", "--data-dir", "nowhere"]
    result = subprocess.run(
        command,
        cwd=tmp_path,
        env=environment,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 1
    assert "data folder does not exist" in result.stderr
