"""Outputs for external consumers, each at a fixed path that holds only its latest version."""

import json
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caskledger.storage.files import Folder
from caskledger.storage.layer import FORMATS, file_reader
from caskledger.storage.scratch import scratch_dir

SUPERSEDED = "_superseded"

_SCHEMA_FILE = "_columns.json"


class OutputFolder:
    """A directory that stores each output in its own ``<name>/`` subdirectory.

    Outputs are staged and then renamed into place, so a failed write leaves the previous version
    intact. Replaced versions move to ``_superseded/`` until a retention job deletes them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "OutputFolder":
        return cls(spark, scratch_dir(spark, "reports"))

    def write(self, name: str, df: DataFrame, file_format: str = "parquet") -> None:
        staging_dir = self.folder.new_subfolder(f"_pending-{name}")
        try:
            df.write.save(staging_dir.path, file_format, **FORMATS[file_format])
        except Exception:
            staging_dir.discard()
            raise
        metadata_json = json.dumps(
            {"format": file_format, "schema": df.schema.jsonValue()}
        )
        self.folder.create_text(f"{staging_dir.name}/{_SCHEMA_FILE}", metadata_json)
        if self.folder.exists(name):
            self.folder.move(
                name, f"{SUPERSEDED}/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
            )
        self.folder.move(staging_dir.name, name)

    def read(self, name: str) -> DataFrame:
        """Read the latest version of an output using its saved schema."""
        metadata = json.loads(self.folder.read_text(f"{name}/{_SCHEMA_FILE}"))
        schema = StructType.fromJson(metadata["schema"])
        return file_reader(self.spark, schema, metadata["format"]).load(
            self.folder / name
        )
