"""Write web pages as WARC archives, deduplicating payloads with revisit records."""

import gzip
import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskledger.llm.rows import join_findings, row_key, to_valid_unicode, to_utf8_bytes
from caskledger.llm.warc_format import serialise_record
from caskledger.llm.warc_reader import (
    MANIFEST_FILENAME,
    MANIFEST_SCHEMA,
    resolve_filesystem,
)
from caskledger.operators.joins import lookup_join
from caskledger.storage.files import Folder
from caskledger.storage.scratch import materialize

# A record id consists of this prefix, the page id and a closing angle bracket.
RECORD_ID_PREFIX = "<urn:page:"

# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_UNSAFE_HEADER_PATTERN = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages: DataFrame,
    folder: str,
    compressed: bool = True,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 30,
) -> None:
    """Append one record per row of ``page_id``, ``url`` and ``html`` to a folder of archives.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response, and the rest as revisits that refer to it. Null html becomes an empty
    payload and a null url is omitted. Duplicate rows produce duplicate records, and a page with a
    null id is always a response.

    Each task writes its own uniquely named files, rolling over at about ``archive_bytes``. Only
    files from successful tasks are committed to the manifest, once the whole job has finished.
    """
    docs = pages.select(
        F.col("page_id").alias("doc_id"), F.col("html").alias("text"), "url"
    )
    records = join_findings(docs, _find_revisits(docs, min_revisit_bytes)).select(
        "key.doc_id",
        to_valid_unicode("row.url").alias("url"),
        to_utf8_bytes("row.text").alias("html"),
        "original",
    )
    root = Folder(pages.sparkSession, folder)
    write_partition = partial(
        _write_files,
        folder=root.path,
        date=datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        compressed=compressed,
        archive_bytes=archive_bytes,
    )
    records.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
        root / MANIFEST_FILENAME, mode="append"
    )


def _find_revisits(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate page to its ``original`` page id, shuffling digests but not payloads."""
    eligible = docs.filter(
        F.col("doc_id").isNotNull() & (F.length(to_utf8_bytes()) >= min_bytes)
    )
    digests = materialize(
        eligible.select(
            row_key(), F.unhex(F.sha2(to_utf8_bytes(), 256)).alias("digest")
        )
    )
    originals = digests.groupBy("digest").agg(F.min("key.doc_id").alias("original"))
    duplicates = lookup_join(digests, originals, ["digest"]).filter(
        "key.doc_id > original"
    )
    return materialize(duplicates.select("key", "original").distinct())


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    compressed: bool,
    archive_bytes: int,
) -> Iterator[pa.RecordBatch]:
    rows = (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
    records = (_build_record(*row, date) for row in rows)
    fs, directory = resolve_filesystem(folder)
    for first_record in records:
        name = f"{uuid4().hex}.warc" + ".gz" * compressed
        fs.create_dir(directory)
        with fs.open_output_stream(
            f"{directory}/{name}", None, buffer_size=1 << 20
        ) as archive:
            length = 0
            for record in chain([first_record], records):
                length += archive.write(
                    gzip.compress(record, 1, mtime=0) if compressed else record
                )
                if length >= archive_bytes:
                    break
        yield pa.record_batch({"name": [name], "length": [length]})


def _build_record(
    page_id: int | None, url: str, html: bytes, original_id: int | None, date: str
) -> bytes:
    record_id = (
        f"<{uuid4().urn}>" if page_id is None else f"{RECORD_ID_PREFIX}{page_id}>"
    )
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(html).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if url:
        fields["WARC-Target-URI"] = _UNSAFE_HEADER_PATTERN.sub(
            lambda match: quote(match[0]), url
        )
    http_header = _HTTP_HEADER % len(html) + b"\r\n\r\n"
    if original_id is None:
        return serialise_record(fields, http_header + html)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE_URI,
        "WARC-Refers-To": f"{RECORD_ID_PREFIX}{original_id}>",
    }
    return serialise_record(fields, http_header)
