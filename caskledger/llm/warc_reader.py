"""Read WARC archives in parallel splits, without mistaking payload bytes for a record boundary.

A payload can contain anything, even another archive, so a task cannot identify record boundaries
from its split alone. Each task therefore only lists candidate records, each with the offset at
which the next record would start. The real records are those reachable from offset 0. They are
found by pointer jumping: locally within a split, then across splits using a number of joins that
is logarithmic in the file's split count. Only offsets are shuffled, never payloads.

Tasks open files through Arrow, which supports mounted directories, HDFS, S3, GCS and Azure.
"""

import gzip
import io
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskledger.errors import LedgerError
from caskledger.llm.rows import flat_map_rows
from caskledger.llm.warc_format import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    MalformedRecordError,
    read_record,
    find_next_record_offset,
)
from caskledger.operators.skew import get_shuffle_partitions
from caskledger.storage.files import Folder
from caskledger.storage.scratch import materialize

MANIFEST_FILENAME = "manifest.parquet"
MANIFEST_SCHEMA = "name string, length long"

_READ_BUFFER_BYTES = 1 << 20
_CANDIDATE_FIELDS = {
    "path": pa.string(),
    **dict.fromkeys(("offset", "successor", "exit"), pa.int64()),
}
_RECORD_FIELDS = {
    "path": pa.string(),
    "fields": pa.map_(pa.string(), pa.string()),
    "http_header": pa.string(),
    "payload": pa.binary(),
}


class CorruptArchiveError(LedgerError):
    """Raised when a file is not a contiguous sequence of complete records."""


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` and ``length`` of each archive in a folder.

    Uses the manifest if present, and otherwise lists all ``.warc`` and ``.warc.gz`` files.
    """
    root = Folder(spark, folder)
    if root.exists(MANIFEST_FILENAME):
        manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(root / MANIFEST_FILENAME)
        return manifest.select(
            F.concat(F.lit(root / ""), "name").alias("path"), "length"
        )
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return reader.format("binaryFile").load(folder).select("path", "length")


def read_archives(archives: DataFrame, split_bytes: int = 8 << 20) -> DataFrame:
    """Read all records in ``archives`` as ``path``, ``fields``, ``http_header`` and ``payload``.

    ``fields`` maps lower-case WARC header names to values. ``.gz`` files consist of gzip members,
    usually one per record. An empty listing or empty files yield no records, and duplicate entries
    are read once. A truncated or corrupt file raises ``CorruptArchiveError`` instead of dropping
    records: eagerly if its offset chain is broken, otherwise in the task that reads the bad record.
    """
    archives = (
        archives.select("path", "length").filter("length > 0").dropna().distinct()
    )
    split_starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = archives.select(
        "path", "length", F.explode(split_starts).alias("start")
    ).select(
        "path", "start", F.least(F.col("start") + split_bytes, "length").alias("end")
    )
    candidates = flat_map_rows(
        _repartition_ranges(splits), _scan_candidate_records, _CANDIDATE_FIELDS
    )
    verified_ranges = _find_verified_ranges(archives, candidates)
    return flat_map_rows(
        _repartition_ranges(verified_ranges), _read_records, _RECORD_FIELDS
    )


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _repartition_ranges(ranges: DataFrame) -> DataFrame:
    """Repartition byte ranges explicitly, since their row size understates the work involved."""
    return ranges.repartition(get_shuffle_partitions(ranges), *ranges.columns)


def _open_archive(uri: str) -> io.BufferedReader:
    fs, path = resolve_filesystem(uri)
    return io.BufferedReader(fs.open_input_file(path), _READ_BUFFER_BYTES)


def _scan_candidate_records(path: str, start: int, end: int) -> Iterator[tuple]:
    """Yield ``(path, offset, successor, exit)`` for each candidate record in a split.

    ``exit`` is the first offset in the candidate's chain that is not a candidate in this split.
    """
    compressed = path.endswith(".gz")
    magic = GZIP_MAGIC if compressed else PLAIN_MAGIC
    with _open_archive(path) as archive:
        archive.seek(start)
        matches = re.finditer(
            re.escape(magic), archive.read(end - start + len(magic) - 1)
        )
        links = (
            (
                offset := start + match.start(),
                find_next_record_offset(archive, offset, compressed),
            )
            for match in matches
        )
        offsets, successors = (
            np.array([link for link in links if link[1]]).reshape(-1, 2).T
        )
    exits = successors.copy()
    while (in_split := np.isin(exits, offsets)).any():
        exits[in_split] = exits[np.searchsorted(offsets, exits[in_split])]
    for link in zip(offsets.tolist(), successors.tolist(), exits.tolist()):
        yield path, *link


def _find_split_entry_points(candidates: DataFrame) -> DataFrame:
    """Return candidates where a chain can enter a split: offset 0 or another candidate's exit."""
    endpoints = candidates.select("*", F.explode(F.array("offset", "exit")).alias("at"))
    is_start = F.col("at") == F.col("offset")
    nodes = endpoints.groupBy("path", "at").agg(
        F.max(F.when(is_start, F.col("exit"))).alias("exit"),
        F.max(~is_start).alias("entered"),
    )
    entry_points = nodes.filter("exit IS NOT NULL AND (entered OR at = 0)")
    return entry_points.selectExpr("path", "at AS offset", "exit")


def _find_verified_ranges(archives: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each split's byte range (``offset`` to ``exit``) of records reachable from byte 0."""
    join_keys = ["path", "offset"]
    file_starts = archives.select("path", F.lit(0).cast("long").alias("offset"))
    entry_points = materialize(_find_split_entry_points(candidates))

    # Pointer jumping: after n iterations, the first 2 ** n entry points from offset 0 are marked
    # as reached, and each jump spans 2 ** n hops.
    state = entry_points.select(
        *join_keys, F.col("exit").alias("jump"), F.expr("offset = 0").alias("reached")
    )
    while not state.filter("reached AND jump IS NOT NULL").isEmpty():
        targets = state.filter("reached").selectExpr(
            "path", "jump AS offset", "true AS landed"
        )
        next_jumps = state.selectExpr("path", "offset AS jump", "jump AS double_jump")
        joined = state.join(targets, join_keys, "left").join(
            next_jumps, ["path", "jump"], "left"
        )
        update_exprs = (
            "double_jump AS jump",
            "reached OR landed IS NOT NULL AS reached",
        )
        state = materialize(joined.selectExpr(*join_keys, *update_exprs))
    verified_ranges = entry_points.join(state.filter("reached"), join_keys, "semi")

    expected_offsets = (
        verified_ranges.select("path", "exit").toDF(*join_keys).union(file_starts)
    )
    actual_offsets = verified_ranges.select(*join_keys).union(
        archives.select("path", "length")
    )
    if gap := expected_offsets.join(actual_offsets, join_keys, "anti").first():
        raise CorruptArchiveError(
            f"{gap.path}: the records break off at byte {gap.offset}"
        )
    return verified_ranges


def _read_records(path: str, start: int, end: int) -> Iterator[tuple]:
    """Stream a byte range record by record, since a file gzipped as a whole is a single range."""
    with _open_archive(path) as archive:
        stream = io.BufferedReader(
            archive.raw.get_stream(start, end - start), _READ_BUFFER_BYTES
        )
        # Keep the outer buffer small, since every peek copies the buffered bytes.
        stream = io.BufferedReader(
            gzip.open(stream) if path.endswith(".gz") else stream, 1 << 16
        )
        try:
            while stream.peek(1):
                fields, http_header, payload = read_record(stream)
                yield path, list(fields.items()), http_header.decode("latin-1"), payload
        except MalformedRecordError as exc:
            raise CorruptArchiveError(
                f"{path}: between bytes {start} and {end}, {exc}"
            ) from exc
