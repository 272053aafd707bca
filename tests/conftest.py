from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from caskledger.session import build_session
from caskledger.storage.layer import Layer
from tests.awkward import generate_edge_case_rows
from tests.support import data_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        {
            # Retry failed tasks once to mimic cluster behaviour.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(settings: dict) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Lower Spark's size thresholds so small tables are planned and partitioned like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.caskledger.hotGroupRows": "0",
        }
    )


@pytest.fixture
def probes(spark, monkeypatch) -> list[list[str]]:
    """Record the input files of each collect, count or isEmpty call on a file-backed DataFrame."""
    scanned_files = []
    dataframe_cls = type(spark.range(0))

    def record_input_files(action: Callable) -> Callable:
        def wrapper(df: DataFrame):
            if files := df.inputFiles():
                scanned_files.append(files)
            return action(df)

        return wrapper

    for name in ("collect", "count", "isEmpty"):
        monkeypatch.setattr(
            dataframe_cls, name, record_input_files(getattr(dataframe_cls, name))
        )
    return scanned_files


@pytest.fixture
def layer(spark, tmp_path) -> Layer:
    return Layer(spark, str(tmp_path / "layer"))


@pytest.fixture
def worked(spark, tmp_path) -> Callable[..., DataFrame]:
    """Return a helper that writes the given rows as source tables and runs a query on them."""
    return lambda query, *args, **table_rows: query(
        spark, write_tables(tmp_path, **table_rows), *args
    )


class DatasetFolders(dict):
    """Resolve the one-year sample dataset lazily, so tests that don't need it run without it."""

    def __missing__(self, name: str) -> str:
        return data_dir({"sample": "sf0.01"}[name])


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return the sample, edge-case and empty dataset directories for end-to-end query tests."""
    root = tmp_path_factory.mktemp("tables")
    edge_case_dir = write_tables(root / "awkward", **generate_edge_case_rows())
    return DatasetFolders(awkward=edge_case_dir, empty=write_tables(root / "empty"))
