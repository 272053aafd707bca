"""Read typed source tables from a directory with one Parquet table per feed, or a bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskledger.errors import SourceError
from caskledger.schemas import FEED_SCHEMAS, table_schema
from caskledger.storage.files import Folder
from caskledger.storage.layer import Layer

# Metadata key for the timestamp of a bronze layer's latest load.
LOADED_AT = "loaded_at"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` with its declared schema.

    If ``data_dir`` is a bronze layer, read its table instead. CSV files have no ``load_date``, so
    in bronze it is the date the row was appended or the date of the full refresh that loaded it.
    """
    schema = table_schema(name)
    bronze = Layer(spark, data_dir).snapshot()
    if not bronze.version:
        return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")
    df = bronze.read(name)
    if "load_date" not in df.columns:
        df = df.withColumn("load_date", F.lit(bronze.marks.get(LOADED_AT)).cast("date"))
    return df.select(schema.names)


def read_load(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the feeds that have a Parquet table in ``data_dir``; raise if there are none."""
    folder = Folder(spark, data_dir)
    feeds = [feed for feed in FEED_SCHEMAS if folder.exists(f"{feed}.parquet")]
    if not feeds:
        raise SourceError(f"{folder.path} holds none of the source tables")
    return {feed: read_table(spark, data_dir, feed) for feed in feeds}


def read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all six feeds, keyed by name, as the bronze input to the transform step."""
    return {feed: read_table(spark, data_dir, feed) for feed in FEED_SCHEMAS}
