import gzip
import hashlib
import tracemalloc
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from caskledger.llm import warc_reader
from caskledger.llm.queries import warc_round_trip
from caskledger.llm.warc_format import serialise_record
from caskledger.llm.warc_reader import CorruptArchiveError, list_archives, read_archives
from caskledger.llm.warc_writer import write_archives
from tests.llm.corpus import prose
from tests.support import assert_same_rows, values

PAGES_SCHEMA = "page_id long, url string, html string"
# Well-formed WARC records to embed in payloads. They must not be read as top-level records.
DECOYS = b"".join(
    serialise_record({"WARC-Type": "resource"}, b"decoy %d" % n) for n in range(5)
)


def write_archive(folder: Path, name: str, payloads: list[bytes]) -> Path:
    """Write a WARC file. Gzip members are uncompressed so magic bytes in payloads stay visible."""
    records = [
        serialise_record({"WARC-Type": "resource"}, payload) for payload in payloads
    ]
    members = [
        gzip.compress(record, 0) if name.endswith(".gz") else record
        for record in records
    ]
    (folder / name).write_bytes(b"".join(members))
    return folder / name


def read_payloads(archives_df, split_bytes: int) -> list[bytes]:
    return sorted(
        bytes(row.payload) for row in read_archives(archives_df, split_bytes).collect()
    )


@pytest.mark.parametrize("split_bytes", [61, 1 << 20])
def test_records_embedded_in_payloads_are_not_parsed(spark, tmp_path, split_bytes):
    payloads = [
        DECOYS,
        # The last embedded record ends at the same offset as the outer one, so their chains merge.
        DECOYS[:-4],
        gzip.compress(DECOYS, 0) * 3,
        b"WARC/1.1\r\nContent-Length: 99999999\r\n\r\n",
        b"WARC/WARC/1.0\r\n\x1f\x8b\x08",
        b"",
    ] * 3
    write_archive(tmp_path, "plain file.warc", payloads)
    write_archive(tmp_path, "packed.warc.gz", payloads)
    write_archive(tmp_path, "empty.warc", [])
    assert read_payloads(list_archives(spark, str(tmp_path)), split_bytes) == sorted(
        payloads * 2
    )


def test_reads_single_member_gzip_and_folded_headers(spark, tmp_path):
    folded_record = serialise_record(
        {"WARC-Type": "resource", "Note": "one\r\n\ttwo"}, b"last"
    )
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(DECOYS + folded_record))
    records = read_archives(list_archives(spark, str(tmp_path)), 40).collect()
    assert len(records) == 6 and records[-1].fields["note"] == "one two"


@pytest.mark.parametrize(
    ("name", "damage"),
    [
        ("cut.warc", lambda data: data[:-9]),
        ("cut.warc.gz", lambda data: data[:-9]),
        ("headless.warc", lambda data: data[3:]),
        ("shifted.warc", lambda data: data[:100] + data[101:]),
    ],
)
def test_corrupt_archive_raises_error(spark, tmp_path, name, damage):
    path = write_archive(tmp_path, name, [b"x" * 200] * 3)
    path.write_bytes(damage(path.read_bytes()))
    with pytest.raises(CorruptArchiveError, match=name):
        read_archives(list_archives(spark, str(tmp_path)), 400)


def test_large_gzip_member_is_read_with_bounded_memory(tmp_path):
    path = tmp_path / "whole.warc.gz"
    file_size = path.write_bytes(
        gzip.compress(serialise_record({}, b"x" * 100_000) * 300, 0)
    )
    tracemalloc.start()
    try:
        record_count = sum(
            1 for _ in warc_reader._read_records(f"file:{path}", 0, file_size)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert record_count == 300 and peak_bytes < file_size / 10


def test_corrupt_record_in_valid_gzip_member_reports_file_name(tmp_path):
    # Synthetic case: a valid gzip member whose last record lacks its terminating blank line.
    path = tmp_path / "sealed.warc.gz"
    file_size = path.write_bytes(gzip.compress(DECOYS[:-4]))
    with pytest.raises(CorruptArchiveError, match="sealed.warc.gz"):
        list(warc_reader._read_records(f"file:{path}", 0, file_size))


def test_duplicate_payloads_of_at_least_100_bytes_become_revisits_of_min_id(
    spark, tmp_path, as_if_large
):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    long_html = prose(1, 50_000)
    pages = [
        *((page_id, at_threshold, 3) for page_id in range(4, 60)),
        *((page_id, at_threshold, None) for page_id in (3, 3, None)),
        *((page_id, below_threshold, None) for page_id in (70, 71)),
        (72, None, None),
        (73, "", None),
        (-1, DECOYS.decode(), None),
        (74, DECOYS.decode(), -1),
        (2**40, long_html, None),
    ]
    urls = [None, "http://a.example/\r\nWARC-Type: forged", "http://ü.example/a b"]
    rows = [(page_id, urls[i % 3], html) for i, (page_id, html, _) in enumerate(pages)]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).withColumns(
        {"text": F.lit(1), "key": F.lit(2)}
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))

    def build_expected_row(page_id, html, original_id) -> tuple:
        payload = (html or "").encode()
        record_type = "response" if original_id is None else "revisit"
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            record_type,
            original_id,
        )

    actual = warc_round_trip(spark, str(tmp_path)).collect()
    assert_same_rows(actual, [build_expected_row(*page) for page in pages])


def test_files_from_failed_task_attempts_are_not_listed(spark, tmp_path, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})

    @F.udf("string")
    def url_after_one_failure(page_id):
        if page_id == 250 and not TaskContext.get().attemptNumber():
            raise OSError("executor lost")
        return f"http://a.example/{page_id}"

    pages_df = spark.range(300, numPartitions=1).toDF("page_id")
    pages_df = pages_df.withColumns(
        {"url": url_after_one_failure("page_id"), "html": F.hex("page_id")}
    )
    write_archives(pages_df, str(tmp_path), compressed=False, archive_bytes=20_000)
    # Simulate a partial file left by a task that failed mid-write.
    (tmp_path / "orphan.warc").write_bytes(DECOYS[:-9])
    archives_df = list_archives(spark, str(tmp_path))
    assert archives_df.count() > 3
    assert read_payloads(archives_df, 8000) == sorted(
        b"%X" % page_id for page_id in range(300)
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
    assert values(read_archives(list_archives(spark, str(tmp_path)))) == []
