"""Detect benchmark contamination in documents using only built-in DataFrame functions.

1. Documents are scanned with sliding windows that start at any word and have as many word shingles
   as a benchmark item. A document with fewer shingles is treated as a single window.
2. Windows and items are fingerprinted with a weighted 64-bit SimHash. Prefix sums make this O(1)
   per window, and several of the 64 vote counters are packed into each long.
3. Multi-index hashing (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing",
   2012) finds every item within the Hamming radius: at least one of five 13-bit blocks must be
   within a fifth of the radius, so items are indexed under all such variants of their blocks.
4. Candidates are verified with the exact weighted Jaccard similarity of their shingles.

Windows with too few benchmark shingles cannot pass verification, so they are pruned before
fingerprinting. This adds no false negatives, and clean text costs only one lookup per word.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskledger.llm.rows import (
    join_findings,
    row_key,
    materialise_findings,
    to_valid_unicode,
    unpack_row,
)
from caskledger.llm.screening import bloom_prefilter
from caskledger.llm.simhash import hamming_ball
from caskledger.operators.joins import broadcast_if_small, fits_broadcast, lookup_join
from caskledger.operators.skew import get_shuffle_partitions
from caskledger.storage.scratch import materialize

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Weight of a shingle found in at most one item. It drops by one each time the item count doubles.
_FULL_WEIGHT = 4
_BLOCKS, _BLOCK_BITS = 5, 13


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds: a window must be within ``radius`` bits and reach ``min_similarity``.

    At a similarity of 0.8, fingerprints differ by ten bits on average, and about one pair in a
    thousand falls outside the default radius. More similar pairs are missed far less often, and
    exact copies have identical fingerprints.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 19


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a ``leaks`` array with ``similarity``, ``item_id``, ``first_word`` and ``words`` per match.

    ``benchmark`` has ``item_id`` and ``text`` columns. Case and punctuation are ignored, and
    shingles common to many items, such as prompt templates, are down-weighted. Each matched item is
    reported with its best window, by descending similarity, with zero-based word offsets. Items
    with identical words are deduplicated to the smallest id. Items and texts that are null or
    shorter than one shingle never match.
    """
    joined = join_findings(docs, _compute_leaks(docs, benchmark, rule))
    return unpack_row(joined, leaks=F.coalesce("leaks", F.array()))


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` for which ``find_leaks`` reports no matches."""
    return join_findings(docs, _compute_leaks(docs, benchmark, rule), "anti").select(
        "row.*"
    )


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: MatchConfig
) -> DataFrame:
    index = _Index.build(benchmark, rule.shingle_words)
    tiles = materialize(_find_candidate_tiles(docs, index, rule.min_similarity))
    candidates = _join_within_radius(
        _fingerprint_windows(tiles, index, rule.min_similarity), index, rule.radius
    )
    matches = _score_candidates(candidates, tiles, index).filter(
        F.col("similarity") >= rule.min_similarity
    )

    word_count = (F.col("size") + rule.shingle_words - 1).alias("words")
    leak = F.struct("similarity", "item_id", "first_word", word_count)
    best_match = F.max_by(leak, F.struct("similarity", -F.col("first_word"))).alias(
        "leak"
    )
    leaks = F.sort_array(F.collect_list("leak"), asc=False).alias("leaks")
    leaks_by_doc = (
        matches.groupBy("key", "item").agg(best_match).groupBy("key").agg(leaks)
    )
    return materialise_findings(leaks_by_doc, F.size("leaks"))


@dataclass(frozen=True)
class _SimHashCounters:
    """Bit-packed SimHash vote counters: long ``j`` counts hash bits ``j``, ``j + bits``, and so on."""

    bits: int

    @property
    def names(self) -> list[str]:
        return [f"votes{i}" for i in range(self.bits)]

    @property
    def _ones(self) -> int:
        return sum(1 << shift for shift in range(0, 64, self.bits))

    def votes(self, shingle: Column, weight: Column) -> dict[str, Column]:
        """Return one shingle's contribution to the ``total`` weight and to each packed long."""
        return {"total": weight} | {
            name: F.shiftrightunsigned(shingle, shift).bitwiseAND(self._ones) * weight
            for shift, name in enumerate(self.names)
        }

    def fingerprint(self, sums: dict[str, Column]) -> Column:
        """Compute the SimHash by biasing each counter to carry when it exceeds half of ``total``."""
        carry_bit = self.bits - 2
        bias = ((1 << carry_bit) - 1 - F.shiftright(sums["total"], 1)) * self._ones
        carries = (F.shiftright(bias + sums[name], carry_bit) for name in self.names)
        bits = (
            F.shiftleft(carry.bitwiseAND(self._ones), shift)
            for shift, carry in enumerate(carries)
        )
        # Keep this non-nullable, or the optimiser infers null checks for every subset of counters.
        return F.coalesce(reduce(lambda acc, x: acc.bitwiseOR(x), bits), F.lit(0))


@dataclass(frozen=True)
class _Index:
    """Search index over the benchmark. Its tables are broadcast only if their row counts are small."""

    shingle_words: int
    sizes: list[int]
    counters: _SimHashCounters
    stored: DataFrame
    prints: DataFrame
    items: int
    shingles: int

    @classmethod
    def build(cls, benchmark: DataFrame, shingle_words: int) -> "_Index":
        deduplicated = benchmark.groupBy(_word_hashes("text").alias("words")).agg(
            F.min("item_id").alias("item_id")
        )
        items = deduplicated.withColumn(
            "size", F.size("words") - shingle_words + 1
        ).filter("size > 0")
        items = materialize(items.withColumn("item", F.monotonically_increasing_id()))
        # Safe to collect: at most one row per word of the longest item.
        size_counts = dict(items.groupBy("size").count().collect())
        sizes = sorted(size_counts) or [1]
        num_shingles = sum(size * n for size, n in size_counts.items())
        counters = _SimHashCounters(16 if sizes[-1] * _FULL_WEIGHT < 1 << 14 else 32)

        shingle_counts = _explode_shingles(items, shingle_words).groupBy(
            "item", "item_id", "shingle"
        )
        shingle_counts = shingle_counts.agg(F.count("*").alias("in_item"))
        weight = F.greatest(F.lit(1), _FULL_WEIGHT + 1 - F.length(F.bin(F.count("*"))))
        weights = shingle_counts.groupBy("shingle").agg(weight.alias("weight"))
        item_shingles = materialize(lookup_join(shingle_counts, weights, ["shingle"]))

        votes = counters.votes(F.col("shingle"), F.col("in_item") * F.col("weight"))
        sums = {name: F.sum(vote) for name, vote in votes.items()}
        fingerprints = item_shingles.groupBy("item").agg(
            F.sum("in_item").cast("int").alias("size"),
            sums["total"].alias("item_total"),
            counters.fingerprint(sums).alias("item_print"),
        )
        return cls(
            shingle_words,
            sizes,
            counters,
            item_shingles,
            materialize(fingerprints),
            sum(size_counts.values()),
            num_shingles,
        )

    @property
    def contents(self) -> DataFrame:
        """Occurrence count (``in_item``) and ``weight`` for each ``item`` and ``shingle``."""
        return broadcast_if_small(self.stored, self.shingles)

    @property
    def weights(self) -> DataFrame:
        return broadcast_if_small(
            self.stored.select("shingle", "weight").distinct(), self.shingles
        )

    def known(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose ``shingle`` occurs in the benchmark.

        If the join needs a shuffle, a size-bounded Bloom filter drops most other rows in the scan.
        """
        if not fits_broadcast(rows.sparkSession, self.shingles):
            rows = bloom_prefilter(rows, self.stored, "shingle", self.shingles)
        return rows.join(self.weights, "shingle", "semi")


def _word_hashes(text: str) -> Column:
    """Tokenise a text column into lower-case words and hash each one."""
    words = F.regexp_extract_all(
        F.lower(to_valid_unicode(text)), F.lit(_WORD_PATTERN), 0
    )
    return F.transform(words, lambda word: F.xxhash64(word))


def _shingle_hash(at: Column, width: int) -> Column:
    return F.xxhash64(*(F.col("words")[at + offset] for offset in range(width)))


def _explode_shingles(rows: DataFrame, width: int) -> DataFrame:
    """Explode ``words`` into one row per ``shingle``, with its start ``position``."""
    last_start = F.size("words") - width
    exploded = rows.withColumn(
        "position", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )
    return exploded.withColumn("shingle", _shingle_hash(F.col("position"), width))


def _find_candidate_tiles(
    docs: DataFrame, index: _Index, min_similarity: float
) -> DataFrame:
    """Return the ``shingles`` of each tile (text chunk) with enough benchmark shingles to match.

    The stride is the longest item's size and each tile spans two strides. Every window therefore
    fits in the tile whose first half it starts in, and very long documents are split across tasks.
    """
    width = index.shingle_words
    stride = index.sizes[-1]
    shingles = _explode_shingles(
        docs.select(row_key(), _word_hashes("text").alias("words")), width
    )
    min_window_size = F.least(F.size("words") - width + 1, F.lit(index.sizes[0]))
    hits = index.known(
        shingles.withColumn("fewest", F.floor(min_similarity * min_window_size))
    )
    tile_start = F.col("position") - F.col("position") % stride
    offsets = F.explode(F.array(tile_start, tile_start - stride)).alias("offset")
    tile_hits = hits.select("key", "fewest", offsets)
    hit_counts = (
        tile_hits.filter("offset >= 0").groupBy("key", "fewest", "offset").count()
    )
    hit_counts = hit_counts.filter(F.col("count") >= F.col("fewest"))
    candidate_offsets = hit_counts.groupBy("key").agg(
        F.collect_list("offset").alias("offsets")
    )

    candidate_docs = join_findings(
        docs, materialise_findings(candidate_offsets, F.size("offsets")), "inner"
    )
    candidate_docs = candidate_docs.select(
        "key", "offsets", _word_hashes("row.text").alias("words")
    )

    def build_tile(offset: Column) -> Column:
        positions = F.sequence(
            offset, F.least(offset + 2 * stride - 1, F.size("words") - width)
        )
        hashes = F.transform(positions, lambda at: _shingle_hash(at, width))
        return F.struct(offset.alias("offset"), hashes.alias("shingles"))

    tiles = candidate_docs.select("key", F.inline(F.transform("offsets", build_tile)))
    return tiles.withColumn("tile", F.monotonically_increasing_id())


def _fingerprint_windows(
    tiles: DataFrame, index: _Index, min_similarity: float
) -> DataFrame:
    """Compute the ``fingerprint`` and ``total`` weight of each window that could match an item."""
    repartitioned = tiles.select("tile", "offset", "shingles").repartition(
        get_shuffle_partitions(tiles), "tile"
    )
    shingles = repartitioned.select(
        "tile", "offset", F.posexplode("shingles").alias("at", "shingle")
    )
    weighted = shingles.join(index.weights, "shingle", "left")
    weight = F.coalesce("weight", F.lit(_FULL_WEIGHT))
    increments = {"known": F.col("weight").isNotNull().cast("long")}
    increments |= index.counters.votes(F.col("shingle"), weight)
    running_frame = (
        Window.partitionBy("tile")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = F.struct(
        "at",
        *(
            F.sum(increments[name]).over(running_frame).alias(name)
            for name in increments
        ),
    )
    by_tile = weighted.select("tile", "offset", prefix_sum.alias("step")).groupBy(
        "tile", "offset"
    )
    prefix_sums = by_tile.agg(F.sort_array(F.collect_list("step")).alias("steps"))

    start, size = F.col("start"), F.col("size")
    starts = F.sequence(F.lit(0), F.least(F.size("steps"), F.lit(index.sizes[-1])) - 1)
    windows = prefix_sums.withColumn("start", F.explode(starts))
    windows = windows.withColumn(
        "size", F.explode(F.lit(np.array(index.sizes, np.int32)))
    )
    # If the first tile is shorter than an item, it contains the whole document.
    length = F.when(
        F.col("offset") + start == 0, F.least(size, F.size("steps"))
    ).otherwise(size)
    # end_sums is null for any other window that runs past the end of its tile.
    end_sums = F.get("steps", start + length - 1)
    preceding_sums = F.get("steps", start - 1)
    sums = {
        name: end_sums[name] - F.coalesce(preceding_sums[name], F.lit(0))
        for name in increments
    }
    candidates = windows.filter(sums["known"] / length >= min_similarity)
    fingerprint = index.counters.fingerprint(sums).alias("fingerprint")
    return candidates.select(
        "tile", "start", "size", sums["total"].alias("total"), fingerprint
    )


def _join_within_radius(windows: DataFrame, index: _Index, radius: int) -> DataFrame:
    """Join windows to same-size items whose fingerprints are within Hamming distance ``radius``."""

    def explode_bucket_keys(fingerprint_col: str) -> Column:
        """Emit one join key per block, encoding the size, block index and block bits."""
        bucket_keys = []
        for block in range(_BLOCKS):
            key_prefix = F.shiftleft(
                F.col("size").cast("long") * _BLOCKS + block, _BLOCK_BITS
            )
            bits = F.shiftrightunsigned(fingerprint_col, block * _BLOCK_BITS)
            bucket_keys.append(key_prefix + bits.bitwiseAND((1 << _BLOCK_BITS) - 1))
        return F.explode(F.array(*bucket_keys))

    masks = np.array(hamming_ball(_BLOCK_BITS, radius // _BLOCKS), np.int64)
    entries = index.prints.withColumn("slot", explode_bucket_keys("item_print"))
    entries = entries.withColumn("mask", F.explode(F.lit(masks)))
    entries = entries.selectExpr(
        "slot ^ mask AS slot", "item", "item_total", "item_print"
    )
    entries = broadcast_if_small(entries, index.items * _BLOCKS * len(masks))
    candidates = windows.withColumn("slot", explode_bucket_keys("fingerprint")).join(
        entries, "slot"
    )
    within_radius = candidates.filter(
        F.expr("bit_count(fingerprint ^ item_print)") <= radius
    )
    return within_radius.select(
        "tile", "start", "size", "total", "item", "item_total"
    ).distinct()


def _score_candidates(
    candidates: DataFrame, tiles: DataFrame, index: _Index
) -> DataFrame:
    """Compute the weighted Jaccard ``similarity`` between each candidate window and its item."""
    pair_cols = ["key", "first_word", "size", "total", "item", "item_total"]
    joined = candidates.join(tiles, "tile").withColumn(
        "first_word", F.expr("offset + start")
    )
    joined = joined.withColumn("size", F.least("size", F.size("shingles")))
    window = F.slice("shingles", F.col("start") + 1, F.col("size"))
    shingles = joined.select(*pair_cols, F.explode(window).alias("shingle"))
    shingle_counts = shingles.groupBy(*pair_cols, "shingle").agg(
        F.count("*").alias("in_window")
    )
    intersection_weight = F.sum(F.least("in_window", "in_item") * F.col("weight"))
    similarity = intersection_weight / (
        F.col("total") + F.col("item_total") - intersection_weight
    )
    shared_shingles = shingle_counts.join(index.contents, ["item", "shingle"])
    return shared_shingles.groupBy(*pair_cols, "item_id").agg(
        similarity.alias("similarity")
    )
