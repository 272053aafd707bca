"""Exact substring deduplication: remove long repeated byte strings with a distributed suffix sort.

Gives the same result as Lee et al., "Deduplicating Training Data Makes Language Models Better"
(2022), without shuffling a suffix for every byte:

1. Each window of ``window`` bytes selects the suffix at its minimiser (smallest hash). Selection
   depends only on content, so equal windows select the same offset, and adjacent windows usually
   share a suffix. A count aggregation filters out suffixes with a unique prefix.
2. The remaining suffixes are range-partitioned by prefix, using sampled bounds. Equal suffixes are
   salted by position, so even a passage in a third of all documents spreads evenly over buckets.
   If more buckets are needed than sampling can resolve, each range is split into several.
3. Each bucket is sorted by multikey quicksort, and windows are compared byte for byte.
4. A window can have a duplicate in another bucket only if its suffix matches the bucket's first or
   last suffix up to the window's end. Those windows are sorted again in reverse, which partitions
   them by the bytes preceding the suffix. The few that straddle a boundary in both passes are
   compared in full.

Hashes are only used to select suffixes and prune candidates, never to establish window equality.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh64_intdigest

from caskledger.llm.rows import (
    ROW_KEY_TYPE,
    flat_map_rows,
    join_findings,
    apply_per_row,
    row_key,
    to_utf8_bytes,
    unpack_row,
)
from caskledger.llm.suffix_bucket import compare_windows
from caskledger.operators.joins import lookup_join, union_by_name
from caskledger.operators.skew import get_shuffle_partitions
from caskledger.storage.scratch import materialize, materialize_with_shuffle_cleanup

_HASHED_BYTES = 8
# The odd integer nearest to 2 ** 64 divided by the golden ratio (Fibonacci hashing).
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS_PER_BATCH = 1 << 16
_POSITION_FIELDS = {"at": pa.int32(), "start": pa.int32(), "end": pa.int32()}
_SUFFIX_FIELDS = {
    "key": ROW_KEY_TYPE,
    "at": pa.int32(),
    "ahead": pa.binary(),
    "behind": pa.binary(),
}
_COMPARISON_SCHEMA = pa.schema(_SUFFIX_FIELDS | _POSITION_FIELDS)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_REMOVAL_RESULT_TYPE = pa.struct([("kept", pa.binary()), ("removed", _SPANS_TYPE)])


@dataclass(frozen=True)
class _SuffixSortConfig:
    window: int
    bucket_suffixes: int
    most_ranges: int

    @property
    def lead(self) -> int:
        """Number of leading bytes of a suffix contained in every window that selects it."""
        return max(_HASHED_BYTES, self.window // 6)


def remove_repeats(
    docs: DataFrame,
    window: int = 400,
    bucket_suffixes: int = 40_000,
    most_ranges: int = 20_000,
) -> DataFrame:
    """Add ``removed`` (maximal byte spans covered by repeated windows) and ``kept`` (the rest).

    A window is repeated if it also occurs at any other position, overlapping or not, in any
    document. All occurrences are removed, which may split a multi-byte character. Null texts and
    texts shorter than ``window`` are kept in full; other texts in duplicate rows are fully removed.

    A task holds about ``bucket_suffixes`` suffixes at a time. Spark samples at most a million keys
    for range bounds, enough for ``most_ranges`` balanced ranges. Neither value affects the result.
    """
    if window < _HASHED_BYTES:
        raise ValueError(f"window must be at least {_HASHED_BYTES} bytes")
    config = _SuffixSortConfig(window, bucket_suffixes, most_ranges)
    spans = _find_repeated_spans(
        docs.select(row_key(), to_utf8_bytes().alias("text")), config
    )
    spans_by_key = spans.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("covered")
    )
    joined = join_findings(docs, materialize_with_shuffle_cleanup(spans_by_key))
    affected_text = F.when(F.col("covered").isNotNull(), to_utf8_bytes("row.text"))
    return unpack_row(
        joined.withColumn(
            "cut",
            apply_per_row(
                _remove_spans, _REMOVAL_RESULT_TYPE, affected_text, F.col("covered")
            ),
        ),
        removed=F.coalesce("cut.removed", F.array()),
        kept=F.coalesce("cut.kept", to_utf8_bytes("row.text")),
    )


def _find_repeated_spans(texts: DataFrame, config: _SuffixSortConfig) -> DataFrame:
    """Return spans (``key``, ``start``, ``end``) that cover exactly the repeated windows."""
    select_suffixes = partial(_select_suffixes, window=config.window, lead=config.lead)
    selected = materialize(
        flat_map_rows(
            texts,
            select_suffixes,
            {"key": ROW_KEY_TYPE, **_POSITION_FIELDS, "lead": pa.int64()},
        )
    )
    candidates = materialize_with_shuffle_cleanup(_filter_shared_prefixes(selected))

    num_suffixes, has_duplicate_rows = candidates.agg(
        F.sum(F.size("places")), F.max("repeated_row")
    ).first()
    texts = texts.dropDuplicates(["key"]) if has_duplicate_rows else texts
    candidate_texts = texts.join(candidates.select("key", "places"), "key")
    suffixes = flat_map_rows(candidate_texts, _extract_suffixes, _SUFFIX_FIELDS)
    forward_pass = _sort_and_compare(suffixes, num_suffixes or 0, config)
    reversed_suffixes = forward_pass.where("ahead IS NOT NULL").select(*_SUFFIX_FIELDS)
    reverse_pass = _sort_and_compare(
        reversed_suffixes, reversed_suffixes.count(), config
    )

    return union_by_name(
        selected.where("lead IS NULL"),
        candidates.where("repeated_row").select("key", F.inline("places")),
        forward_pass.where("start IS NOT NULL"),
        reverse_pass.where("start IS NOT NULL").selectExpr(
            "key", "-end AS start", "-start AS end"
        ),
        _compare_boundary_windows(
            reverse_pass.where("ahead IS NOT NULL").select(*_SUFFIX_FIELDS),
            config.window,
        ),
    )


def _filter_shared_prefixes(suffixes: DataFrame) -> DataFrame:
    """Collect each text's positions of suffixes with a shared prefix, and flag duplicate rows."""
    shared_prefixes = suffixes.groupBy("lead").count().where("count > 1")
    positions = F.collect_set(F.struct(*_POSITION_FIELDS))
    return (
        lookup_join(suffixes, shared_prefixes, ["lead"], "semi")
        .groupBy("key")
        .agg(
            positions.alias("places"),
            (F.count("*") > F.size(positions)).alias("repeated_row"),
        )
    )


def _select_suffixes(key: dict, text: bytes, window: int, lead: int) -> Iterator[tuple]:
    """Yield each selected suffix's position, the span its windows cover, and its prefix hash.

    In periodic text, a suffix's windows can equal those one period earlier. These known repeats
    skip the sort, as the earlier windows represent them, and are emitted with a null hash.
    """
    for offset in range(0, len(text) - window + 1, _WINDOWS_PER_BATCH):
        chunk = text[offset : offset + _WINDOWS_PER_BATCH + window - 1]
        minimisers = _minimiser_positions(chunk, window, lead)
        starts = np.flatnonzero(np.diff(minimisers, prepend=-1))
        ends = np.append(starts[1:], len(minimisers)) + window - 1
        periodic_spans, prev_pos, prev_hash = [], 0, None
        for pos, start, end in (
            np.column_stack([minimisers[starts], starts, ends]) + offset
        ).tolist():
            prefix_hash = xxh64_intdigest(text[pos : pos + lead]) >> 1
            period = pos - prev_pos
            may_be_periodic = prefix_hash == prev_hash and start >= period
            if (
                may_be_periodic
                and text[start - period : end - period] == text[start:end]
            ):
                periodic_spans.append((start - period, end))
            else:
                yield key, pos, start, end, prefix_hash
            prev_pos, prev_hash = pos, prefix_hash
        yield from (
            (key, None, start, end, None) for start, end in _merge_spans(periodic_spans)
        )


def _minimiser_positions(text: bytes, window: int, lead: int) -> np.ndarray:
    """Return each window's leftmost minimum-hash position at least ``lead`` bytes from its end."""
    num_positions = len(text) - lead + 1
    positions_per_window = window - lead + 1
    words = np.ndarray(num_positions, "<u8", text, strides=(1,))
    minima = (words * _HASH_MULTIPLIER >> 32 << 32) | np.arange(
        num_positions, dtype=np.uint64
    )
    width = 1
    while step := min(width, positions_per_window - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _extract_suffixes(key: dict, text: bytes, places: list[dict]) -> Iterator[tuple]:
    for pos, start, end in map(dict.values, places):
        yield key, pos, text[pos:end], text[start:pos][::-1]


def _sort_and_compare(
    suffixes: DataFrame, num_suffixes: int, config: _SuffixSortConfig
) -> DataFrame:
    """Return the ``start`` and ``end`` of each suffix's span that repeats in its bucket, if any.

    Windows that reach a bucket boundary are returned as a suffix of the reversed text, with
    negated positions. That suffix starts with the same ``lead`` bytes in reverse order.
    """
    num_buckets = math.ceil(num_suffixes / config.bucket_suffixes)
    num_partitions = max(
        min(num_buckets, config.most_ranges), get_shuffle_partitions(suffixes)
    )
    partitioned, bucket_size = (
        suffixes.repartitionByRange(num_partitions, "ahead", F.xxhash64("key", "at")),
        math.inf,
    )
    if num_buckets > num_partitions:
        # Spark's sort can spill to disk, and any slice of a sorted partition is itself a range.
        partitioned, bucket_size = (
            partitioned.sortWithinPartitions("ahead"),
            config.bucket_suffixes,
        )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for bucket in _rebatch(batches, bucket_size):
            yield from _compare_bucket(bucket, config.window, config.lead).to_batches()

    return materialize_with_shuffle_cleanup(
        partitioned.mapInArrow(compare_partition, from_arrow_schema(_COMPARISON_SCHEMA))
    )


def _rebatch(batches: Iterator[pa.RecordBatch], size: float) -> Iterator[pa.Table]:
    """Yield tables of ``size`` rows, preserving order. The last table may be smaller."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        while num_rows >= size:
            table = pa.Table.from_batches(buffer)
            yield table[:size]
            buffer = table[size:].to_batches()
            num_rows = num_rows - size
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _compare_bucket(bucket: pa.Table, window: int, lead: int) -> pa.Table:
    first_match, last_match, first_unresolved = compare_windows(bucket, window)
    positions = bucket["at"].to_numpy()
    is_unmatched = first_match < 0
    is_unresolved = first_unresolved <= pc.binary_length(bucket["behind"]).to_numpy()
    ahead, behind = np.full((2, len(bucket)), None)
    for row in np.flatnonzero(is_unresolved).tolist():
        suffix_bytes = bucket["ahead"][row].as_py()[: window - first_unresolved[row]]
        ahead[row] = suffix_bytes[:lead][::-1] + bucket["behind"][row].as_py()
        behind[row] = suffix_bytes[lead:]
    start = pa.array(positions - last_match, mask=is_unmatched)
    end = pa.array(positions - first_match + window, mask=is_unmatched)
    result = pa.table(
        [bucket["key"], -positions - lead, ahead, behind, start, end],
        schema=_COMPARISON_SCHEMA,
    )
    return result.filter(is_unresolved | ~is_unmatched)


def _compare_boundary_windows(suffixes: DataFrame, window: int) -> DataFrame:
    """Return the repeated spans among windows that straddled a bucket boundary in both passes.

    The boundaries determine both halves of such a window, so there are few distinct values.
    """
    content_cols = ["ahead", "behind"]

    def explode_windows(ahead: bytes, behind: bytes, copies: int) -> Iterator[tuple]:
        text = behind[::-1] + ahead
        for start in range(len(text) - window + 1):
            yield ahead, behind, copies, len(behind) - start, text[
                start : start + window
            ]

    fields = dict.fromkeys(content_cols, pa.binary())
    fields |= {"copies": pa.int64(), "distance": pa.int32(), "window": pa.binary()}
    windows = flat_map_rows(
        suffixes.groupBy(*content_cols).count(), explode_windows, fields
    )
    repeated = (
        windows.groupBy("window").agg(F.sum("copies").alias("total")).where("total > 1")
    )
    match_bounds = lookup_join(windows, repeated, ["window"], "semi").groupBy(
        *content_cols
    )
    match_bounds = match_bounds.agg(
        F.min("distance").alias("first"), F.max("distance").alias("last")
    )
    matched = lookup_join(suffixes, match_bounds, content_cols, "inner")
    return matched.selectExpr(
        "key", "at - last AS start", f"at - first + {window} AS end"
    )


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: bytes | None, covered: list[dict] | None) -> tuple | None:
    if text is None:
        return None
    removed = _merge_spans([(span["start"], span["end"]) for span in covered])
    offsets = [0, *(offset for span in removed for offset in span), len(text)]
    return (
        b"".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2])),
        removed,
    )
