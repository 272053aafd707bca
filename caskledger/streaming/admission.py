"""Exactly-once ingestion of delivered files into the bronze layer.

A file is marked ``settled`` once its outcome is final, and identical redeliveries are ignored. If
different lines arrive for it later, such as the rest of a truncated file, they are written to
``late_lines`` and logged, so nothing is dropped silently.
"""

import logging
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskledger.errors import TableError
from caskledger.operators.counting import count_distinct_by_block
from caskledger.operators.joins import union_by_name
from caskledger.plans.bronze import OUTCOMES, QUARANTINE, log_outcomes
from caskledger.schemas import CSV_LINES_SCHEMA, DAILY_FEEDS, FEED_SCHEMAS
from caskledger.session import run_concurrently
from caskledger.sources import deliveries
from caskledger.sources.deliveries import FILE
from caskledger.sources.tables import LOADED_AT
from caskledger.storage.layer import Draft
from caskledger.storage.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

LATE_LINES_TABLE = "late_lines"
WAITING_LINES_TABLE = "waiting_lines"
DELIVERY_STATES = "delivery_states"

_COMPLETE_ONLY_KEY = "admits_complete_only"
_LINE_KEYS = [*FILE, "line_no"]
_STATES_SQL = """
    SELECT delivery_id,
           CASE WHEN NOT bool_and(settled) THEN 'waiting'
                WHEN bool_or(status = 'failed') THEN 'refused'
                ELSE 'admitted' END AS state,
           sort_array(collect_list(feed) FILTER (WHERE status = 'missing')) AS missing_files,
           sort_array(collect_list(feed) FILTER (WHERE status = 'failed')) AS failed_files
    FROM {source} GROUP BY delivery_id"""


def admit(draft: Draft, batch: DataFrame, complete_only: bool) -> None:
    """Validate a micro-batch's files and append those that pass to bronze, reading the batch once.

    With ``complete_only``, a delivery is buffered until all six files have arrived. It is then
    rejected if any file failed, or else loaded in full. ``delivery_states`` reports the result.
    """
    if draft.tables and draft.marks.get(_COMPLETE_ONLY_KEY) != complete_only:
        raise TableError(
            f"layer '{draft.layer.name}' was filled by another kind of job"
        )
    now = datetime.now(UTC)
    draft.marks |= {LOADED_AT: now.isoformat(), _COMPLETE_ONLY_KEY: complete_only}
    lines = _deduplicate_lines(
        union_by_name(batch, draft.read(WAITING_LINES_TABLE))
        if WAITING_LINES_TABLE in draft.tables
        else batch
    )
    content_hash = F.bit_xor(F.xxhash64("line_no", "line_text")).alias("content")
    headers = deliveries.file_headers(lines, content_hash)
    if OUTCOMES in draft.tables:
        _report_late_lines(draft, lines, headers.table)
        headers = headers.changed(
            lambda files: materialize(_filter_unsettled_files(files, draft))
        )

    bad_records = materialize(deliveries.bad_records(lines, headers))
    outcomes = materialize(
        _filter_unsettled_files(
            _compute_file_outcomes(headers.table, bad_records, complete_only), draft
        )
    )
    files = replace(headers, table=outcomes)

    def write_table(table: str) -> None:
        if table == OUTCOMES:
            unchanged = (
                [draft.read(table).join(outcomes, FILE, "anti")]
                if table in draft.tables
                else []
            )
            draft.replace(table, union_by_name(outcomes, *unchanged))
            log_outcomes(
                outcomes.filter("settled") if complete_only else outcomes, complete_only
            )
        elif table == QUARANTINE:
            new_bad_records = (
                bad_records.join(draft.read(table), _LINE_KEYS, "anti")
                if table in draft.tables
                else bad_records
            )
            draft.create_or_append(table, new_bad_records)
        elif table == WAITING_LINES_TABLE:
            waiting_lines = lines.join(outcomes.filter("NOT settled"), FILE, "semi")
            draft.replace(table, waiting_lines.select(CSV_LINES_SCHEMA.names))
            draft.define_view(DELIVERY_STATES, OUTCOMES, _STATES_SQL)
        else:
            audit_cols = (
                {"load_date": F.lit(now.date())} if table in DAILY_FEEDS else {}
            )
            records = deliveries.typed_records(lines, files, table)
            draft.create_or_append(table, records.withColumns(audit_cols))

    tables = [*FEED_SCHEMAS, OUTCOMES, QUARANTINE] + [
        WAITING_LINES_TABLE
    ] * complete_only
    run_concurrently(draft.layer.spark, write_table, tables)


def _filter_unsettled_files(files: DataFrame, draft: Draft) -> DataFrame:
    if OUTCOMES not in draft.tables:
        return files
    return files.join(draft.read(OUTCOMES).filter("settled"), FILE, "anti")


def _deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines and materialize them by feed, shuffling them only if duplicates exist."""
    materialized = deliveries.store_by_feed(lines, (*FEED_SCHEMAS,))
    known_feed_lines = materialized.filter(F.col("feed").isin(*FEED_SCHEMAS))
    if (
        count_distinct_by_block(known_feed_lines, FILE, "line_no")
        .filter("rows > numbers")
        .isEmpty()
    ):
        return materialized
    return deliveries.store_by_feed(
        materialized.dropDuplicates(_LINE_KEYS), (*FEED_SCHEMAS,)
    )


def _compute_file_outcomes(
    headers: DataFrame, bad_records: DataFrame, complete_only: bool
) -> DataFrame:
    is_settled = F.col("status") != "missing"
    if complete_only:
        is_settled = F.bool_and(is_settled).over(Window.partitionBy("delivery_id"))
    outcomes = deliveries.file_outcomes(
        headers, bad_records, (*FEED_SCHEMAS,), complete_only
    )
    content_hashes = headers.select(*FILE, "content")
    return outcomes.withColumn("settled", is_settled).join(content_hashes, FILE, "left")


def _report_late_lines(draft: Draft, lines: DataFrame, headers: DataFrame) -> None:
    settled_hashes = (
        draft.read(OUTCOMES)
        .filter("settled")
        .select(*FILE, F.col("content").alias("before"))
    )
    changed_files = (
        headers.join(settled_hashes, FILE).filter("content != before").select(FILE)
    )
    changed_files, metrics = materialize_with_metrics(changed_files, files=F.count("*"))
    if metrics["files"]:
        draft.create_or_append(
            LATE_LINES_TABLE,
            lines.join(changed_files, FILE, "semi").select(CSV_LINES_SCHEMA.names),
        )
        for file in changed_files.toLocalIterator():
            log.warning(
                "delivery %s: other lines came for settled file %s; see %s",
                *file,
                LATE_LINES_TABLE,
            )
