"""A versioned set of tables and views with atomic commits.

Spark writes every change to a new directory. A small versioned manifest, written last, lists the
directories that make up each table, and readers use the latest manifest. As a result, failed jobs
have no visible effect, readers always see a consistent snapshot, and retries need no cleanup.
"""

import json
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from posixpath import basename
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caskledger.errors import PublishError, TableError
from caskledger.session import concurrent_file_writers, run_concurrently
from caskledger.storage.files import Folder, OwnFolder
from caskledger.storage.scratch import scratch_dir

# Reader and writer options that let each file format round-trip without data loss.
FORMATS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}

# Compaction threshold, to stop streaming appends from accumulating small files.
MERGE_AFTER_APPENDS = 64

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Enough for a year of monthly partitions plus a few outliers. Each open file uses task memory.
_MAX_CONCURRENT_WRITERS = 20
# Snappy output is much larger once ids and names outgrow Parquet's dictionary encoding.
_COMPRESSION = {"parquet": "zstd", "csv": "none"}


def file_reader(
    spark: SparkSession, schema: StructType, file_format: str
) -> DataFrameReader:
    """Return a reader for files written in one of the ``FORMATS``."""
    reader = (
        spark.read.format(file_format).schema(schema).options(**FORMATS[file_format])
    )
    # Override nullValue so that a quoted empty string is not read as null like an empty field.
    return reader.option("nullValue", "\uffff") if file_format == "csv" else reader


def _manifest_name(version: int) -> str:
    return f"_versions/{version:08d}.json"


class Layer:
    """The tables and views under one directory, which is created on the first publish.

    A layer supports a single writer. A publish fails if another writer commits first.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.name = basename(self.folder.path)

    @classmethod
    def in_scratch(cls, spark: SparkSession, name: str) -> "Layer":
        """Create an empty layer in this run's scratch space."""
        return cls(spark, f"{scratch_dir(spark, 'layer')}/{name}")

    def version(self) -> int:
        """Return the latest version, using binary search to avoid listing every manifest."""

        def is_missing(version: int) -> bool:
            return not self.folder.exists(_manifest_name(version))

        upper = 1
        while not is_missing(upper):
            upper *= 2
        return bisect_left(range(upper), True, lo=upper // 2 + 1, key=is_missing) - 1

    def snapshot(self, version: int | None = None) -> "Snapshot":
        """Return a snapshot of the given or latest version, isolated from later publishes."""
        return Snapshot(self, self.version() if version is None else version)

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table or view."""
        return self.snapshot().read(name)

    @contextmanager
    def publish(self) -> Iterator["Draft"]:
        """Stage changes in a draft and commit them atomically when the block exits."""
        draft = Draft(self, self.version())
        try:
            yield draft
        except Exception as error:
            draft.discard()
            raise PublishError(
                f"layer '{self.name}' was not published: {error}"
            ) from error
        try:
            self.folder.create_text(_manifest_name(draft.version + 1), draft.manifest())
        except FileExistsError as error:
            raise PublishError(
                f"layer '{self.name}' was not published: {error}"
            ) from error

    def write_files(
        self,
        table: str,
        rows: DataFrame,
        path: str,
        file_format: str,
        partition_by: str | None,
    ) -> None:
        """Write new rows of ``table`` to a directory that is not yet visible to readers."""
        writer = rows.write.format(file_format).options(**FORMATS[file_format])
        with concurrent_file_writers(rows.sparkSession, _MAX_CONCURRENT_WRITERS):
            writer.save(
                path, partitionBy=partition_by, compression=_COMPRESSION[file_format]
            )

    def superseded_folders(self, keep_versions: int = 2) -> list[str]:
        """List directories referenced only by older versions, for a retention job to delete."""
        versions = range(self.version(), 0, -1)
        used = [self.snapshot(version).folders() for version in versions]
        stale = (
            set()
            .union(*used[keep_versions:])
            .difference(*used[: max(keep_versions, 1)])
        )
        return [
            self.folder / name for name in sorted(stale) if self.folder.exists(name)
        ]


class Snapshot:
    """A layer at a specific version.

    ``marks`` holds metadata that must be committed atomically with the tables, such as which
    loads have already been applied.
    """

    def __init__(self, layer: Layer, version: int):
        manifest = (
            json.loads(layer.folder.read_text(_manifest_name(version)))
            if version
            else {}
        )
        self.layer = layer
        self.version = version
        self.tables: dict[str, dict] = manifest.get("tables", {})
        self.views: dict[str, dict] = manifest.get("views", {})
        self.marks: dict = manifest.get("marks", {})

    def read(self, name: str) -> DataFrame:
        """Read a table, or evaluate a view against this version's tables."""
        if name in self.views:
            view = self.views[name]
            return self.layer.spark.sql(view["sql"], source=self.read(view["source"]))
        return self._scan(name, self._table(name))

    def register(self, prefix: str = "") -> None:
        """Register every table and view as a temporary view for ``spark.sql``."""
        for name in [*self.tables, *self.views]:
            self.read(name).createOrReplaceTempView(prefix + name)

    def paths(self, name: str) -> list[str]:
        """Return the paths of a table's data directories."""
        return [self.layer.folder / folder for folder in self._table(name)["folders"]]

    def folders(self) -> set[str]:
        """Return all directories referenced by this version, relative to the layer root."""
        return {
            folder
            for metadata in self.tables.values()
            for folder in metadata["folders"]
        }

    def _table(self, name: str) -> dict:
        if name not in self.tables:
            raise TableError(
                f"table '{name}' does not exist in layer '{self.layer.name}'"
            )
        return self.tables[name]

    def _scan(self, name: str, metadata: dict) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"])
        reader = file_reader(self.layer.spark, schema, metadata["format"])
        if metadata["partition_by"]:
            reader = reader.option("basePath", self.layer.folder / name)
        paths = [self.layer.folder / folder for folder in metadata["folders"]]
        return reader.load(paths).select(schema.names)


class Draft(Snapshot):
    """The uncommitted next version of a layer. Its changes are visible only through the draft."""

    def __init__(self, layer: Layer, version: int):
        super().__init__(layer, version)
        self._written: list[OwnFolder] = []

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Create or overwrite a table and return the stored rows."""
        self.tables[name] = self._write(name, rows, file_format, partition_by)
        return self.read(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several independent tables concurrently."""
        run_concurrently(
            self.layer.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append to an existing table by column name and return the new rows as stored.

        Missing columns are filled with nulls. Columns not in the table schema raise an error.
        """
        self._merge_small_appends(name)
        appended = self._write_into(name, rows)
        self.tables[name]["folders"] += appended["folders"]
        return self._scan(name, appended)

    def create_or_append(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        if name in self.tables:
            return self.append(name, rows)
        return self.replace(name, rows, partition_by)

    def replace_partitions(
        self, name: str, rows: DataFrame, also: Iterable[str | None] = ()
    ) -> None:
        """Overwrite the partitions present in ``rows``, leaving the others untouched.

        ``also`` lists extra partition values, as strings, to overwrite even without any new rows.
        """
        if not (partition_col := self._table(name)["partition_by"]):
            raise TableError(f"table '{name}' is not partitioned")
        new_folders = self._write_into(name, rows)["folders"]
        replaced = {unquote(basename(folder)) for folder in new_folders}
        replaced |= {f"{partition_col}={value or _NULL_PARTITION}" for value in also}
        retained = [
            f
            for f in self.tables[name]["folders"]
            if unquote(basename(f)) not in replaced
        ]
        self.tables[name]["folders"] = retained + new_folders

    def define_view(self, name: str, source: str, sql: str) -> None:
        """Create or replace a view. ``sql`` refers to the ``source`` table as ``{source}``."""
        self.views[name] = {"source": source, "sql": sql}

    def drop(self, name: str) -> None:
        """Drop a table from this version if it exists. Earlier versions are unaffected."""
        self.tables.pop(name, None)

    def clear(self) -> None:
        """Remove all tables, views and marks from this version, e.g. for a full refresh."""
        self.tables, self.views, self.marks = {}, {}, {}

    def manifest(self) -> str:
        return json.dumps(
            {"tables": self.tables, "views": self.views, "marks": self.marks}
        )

    def discard(self) -> None:
        """Delete the directories written by this draft."""
        for folder in self._written:
            folder.discard()

    def _merge_small_appends(self, name: str) -> None:
        """Compact recent appends once they reach the threshold. No row is compacted twice."""
        metadata = self._table(name)
        num_compacted = metadata.get("settled_folders", 1)
        uncompacted = metadata["folders"][num_compacted:]
        if len(uncompacted) >= MERGE_AFTER_APPENDS and not metadata["partition_by"]:
            merged = self._write_into(
                name, self._scan(name, metadata | {"folders": uncompacted})
            )
            metadata["folders"][num_compacted:] = merged["folders"]
            metadata["settled_folders"] = num_compacted + 1

    def _write_into(self, name: str, rows: DataFrame) -> dict:
        metadata = self._table(name)
        schema = StructType.fromJson(metadata["schema"])
        input_cols = set(rows.columns)
        if unknown_cols := sorted(input_cols - set(schema.names)):
            raise TableError(f"table '{name}' has no column {', '.join(unknown_cols)}")
        aligned = [
            (F.col(c.name) if c.name in input_cols else F.lit(None))
            .cast(c.dataType)
            .alias(c.name)
            for c in schema
        ]
        return self._write(
            name, rows.select(aligned), metadata["format"], metadata["partition_by"]
        )

    def _write(
        self, name: str, rows: DataFrame, file_format: str, partition_by: str | None
    ) -> dict:
        # Hive-style key=value naming lets Spark discover partitions across multiple writes.
        target = self.layer.folder.new_subfolder(
            f"{name}/written=v{self.version + 1:08d}"
        )
        self._written.append(target)
        self.layer.write_files(name, rows, target.path, file_format, partition_by)
        folders = [target.name]
        if partition_by:
            folders = [
                f"{target.name}/{part}" for part in self.layer.folder.names(target.name)
            ]
        return {
            "schema": rows.schema.jsonValue(),
            "format": file_format,
            "partition_by": partition_by,
            "folders": folders,
        }
