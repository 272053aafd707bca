"""Score documents with a Stupid Backoff language model, using only aggregations and joins.

Based on Brants et al., "Large Language Models in Machine Translation" (2007). A token's score is
the count of the longest observed n-gram ending at it, divided by the count of that n-gram's
context, times a penalty per backoff step. The model stays distributed throughout:

1. Explode documents into n-grams, count them per block, and partition them by hash range.
2. Aggregate by hash range to build the count table, with one ``shard`` per range.
3. Join the exploded n-grams to the count table, shard by shard.
4. Regroup the counts by block, score the tokens, and sum the scores per document.

Each block emits an n-gram only once, regardless of its frequency. If there are so many blocks that
frequent n-grams would still skew a shard, blocks are hashed into stripes. Each stripe is aggregated
and joined independently, and only the per-stripe totals are merged in the shard.
N-grams are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskledger.llm.ngram_blocks import (
    Block,
    encode,
    pack_counts,
    pack_hashes,
    unpack_counts,
    unpack_hashes,
)
from caskledger.operators.joins import union_by_name
from caskledger.operators.skew import get_shuffle_partitions
from caskledger.storage.scratch import materialize_with_shuffle_cleanup

_BY_SHARD = ["shard"]
_BY_STRIPE = ["shard", "stripe"]


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings. None of them affect the result.

    Shards are processed in sequential ``waves``, so only one wave's shuffle is on disk at a time.
    """

    block_bytes: int = 4 << 20
    ngrams_per_shard: int = 1 << 20
    waves: int = 3
    blocks_per_stripe: int = 1 << 17


def score_documents(
    docs: DataFrame,
    model_docs: DataFrame | None = None,
    order: int = 3,
    penalty: float = 0.4,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_backoffs``, ``log10_score`` and ``perplexity`` per row.

    The model is trained on ``model_docs``. If omitted, each document is scored against all other
    ``docs`` (leave-one-out) so it cannot inflate its own score; duplicate rows count as separate
    documents. Leading tokens use the available context. An out-of-vocabulary token backs off once
    more and gets a count of 1. Null or blank texts have score 0 and null perplexity.
    """
    blocks = encode(docs, sharding.block_bytes)
    leave_one_out = model_docs is None
    model_blocks = blocks if leave_one_out else encode(model_docs, sharding.block_bytes)
    (num_tokens, num_blocks), (num_model_tokens, num_model_blocks) = (
        _count_words_and_blocks(blocks),
        _count_words_and_blocks(model_blocks),
    )
    num_stripes = math.ceil(
        max(num_blocks, num_model_blocks) / sharding.blocks_per_stripe
    )
    num_ngrams = order * max(num_tokens, num_model_tokens)
    shards_per_wave = math.ceil(num_ngrams / sharding.ngrams_per_shard / sharding.waves)
    shards_per_wave = max(shards_per_wave, get_shuffle_partitions(docs))
    num_shards = shards_per_wave * sharding.waves

    wave_counts = []
    for first_shard in range(0, num_shards, shards_per_wave):
        wave = range(first_shard, first_shard + shards_per_wave)
        query_ngrams = _explode_ngrams(blocks, order, wave, num_shards)
        model_ngrams = (
            query_ngrams
            if leave_one_out
            else _explode_ngrams(model_blocks, order, wave, num_shards)
        )
        # With leave-one-out, an n-gram seen once occurs in no other document and can be pruned.
        min_count = 2 if leave_one_out else 1
        wave_counts.append(
            materialize_with_shuffle_cleanup(
                _get_ngram_counts(query_ngrams, model_ngrams, min_count, num_stripes)
            )
        )

    def score_group(block: pa.Table, shard_counts: pa.Table) -> pa.Table:
        counts = unpack_counts(shard_counts.sort_by("shard")["counts"])
        return _score_block(
            block, counts, order, penalty, num_model_tokens, leave_one_out
        )

    cogrouped = blocks.groupBy("block").cogroup(
        union_by_name(*wave_counts).groupBy("block")
    )
    scores = cogrouped.applyInArrow(
        score_group, "doc_id long, n_tokens long, n_backoffs long, log10_score double"
    )
    return scores.withColumn(
        "perplexity", F.pow(10, -F.try_divide("log10_score", "n_tokens"))
    )


def _count_words_and_blocks(blocks: DataFrame) -> tuple[int, int]:
    """Return the total number of tokens and the number of blocks."""
    return blocks.agg(F.zeroifnull(F.sum("tokens")), F.count("*")).first()


def _explode_ngrams(
    blocks: DataFrame, order: int, wave: range, num_shards: int
) -> DataFrame:
    """Return sorted distinct n-gram ``hashes`` and ``counts`` per block and shard in ``wave``."""

    def get_shard_ids(hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * num_shards >> 32).view(np.int64)

    def count_block_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block_id in enumerate(batch["block"].to_pylist()):
                block = Block.of(batch, row)
                ngrams = np.concatenate([hashes for _, hashes in block.ngrams(order)])
                shard_ids = get_shard_ids(ngrams)
                wave_ngrams = ngrams[
                    (shard_ids >= wave.start) & (shard_ids < wave.stop)
                ]
                hashes, counts = np.unique(wave_ngrams, return_counts=True)
                shard_ids = get_shard_ids(hashes)
                offsets = np.flatnonzero(
                    np.diff(shard_ids, prepend=-1, append=num_shards)
                )
                yield pa.record_batch(
                    {
                        "shard": shard_ids[offsets[:-1]],
                        "block": np.full(len(offsets) - 1, block_id),
                        "hashes": pack_hashes(hashes, offsets),
                        "counts": pack_counts(counts, offsets),
                    }
                )

    return blocks.mapInArrow(
        count_block_ngrams, "shard long, block long, hashes binary, counts binary"
    )


def _get_ngram_counts(
    query_ngrams: DataFrame, model_ngrams: DataFrame, min_count: int, num_stripes: int
) -> DataFrame:
    """Look up the total ``counts`` of ``query_ngrams`` in ``model_ngrams``, per block and shard."""
    if num_stripes <= 1:
        count_table = _build_count_table(model_ngrams, _BY_SHARD, min_count)
        return _join_counts(
            query_ngrams, count_table, _BY_SHARD, keep=["block", "shard"]
        )

    stripe = F.pmod(F.xxhash64("block"), F.lit(num_stripes))
    query_ngrams = query_ngrams.withColumn("stripe", stripe)
    model_ngrams = model_ngrams.withColumn("stripe", stripe)
    count_table = _build_count_table(
        _build_count_table(model_ngrams, _BY_STRIPE), _BY_SHARD, min_count
    )
    # Send each stripe only the totals for its own n-grams, to avoid replicating the count table.
    stripe_ngrams = _build_count_table(query_ngrams, _BY_STRIPE)
    stripe_counts = _join_counts(
        stripe_ngrams, count_table, _BY_SHARD, keep=[*_BY_STRIPE, "hashes"]
    )
    return _join_counts(
        query_ngrams, stripe_counts, _BY_STRIPE, keep=["block", "shard"]
    )


def _build_count_table(
    ngrams: DataFrame, keys: list[str], min_count: int = 1
) -> DataFrame:
    """Aggregate n-grams by ``keys`` into sorted ``hashes`` and summed ``counts``."""

    def sum_counts(group: pa.Table) -> pa.Table:
        hashes, inverse = np.unique(unpack_hashes(group["hashes"]), return_inverse=True)
        counts = np.bincount(inverse, unpack_counts(group["counts"])).astype(np.int64)
        meets_min_count = counts >= min_count
        offsets = np.array([0, meets_min_count.sum()])
        return pa.table(
            {
                **{key: group[key][:1] for key in keys},
                "hashes": pack_hashes(hashes[meets_min_count], offsets),
                "counts": pack_counts(counts[meets_min_count], offsets),
            }
        )

    schema = ngrams.select(*keys, "hashes", "counts").schema
    return ngrams.groupBy(*keys).applyInArrow(sum_counts, schema)


def _join_counts(
    ngrams: DataFrame, count_table: DataFrame, keys: list[str], keep: list[str]
) -> DataFrame:
    """Left-join n-grams to the count table. Order is preserved, so the hashes can be dropped."""

    def lookup_counts(queries: pa.Table, shard: pa.Table) -> pa.Table:
        query_hashes = unpack_hashes(queries["hashes"])
        model_hashes = unpack_hashes(shard["hashes"])
        indices = np.searchsorted(model_hashes, query_hashes)
        counts = np.append(unpack_counts(shard["counts"]), 0)[indices]
        counts[np.append(model_hashes, np.uint64(0))[indices] != query_hashes] = 0
        sizes = pc.binary_length(queries["hashes"]).to_numpy() // query_hashes.itemsize
        packed_counts = pack_counts(counts, np.append(0, np.cumsum(sizes)))
        return queries.select(keep).append_column("counts", packed_counts)

    cogrouped = ngrams.groupBy(*keys).cogroup(count_table.groupBy(*keys))
    return cogrouped.applyInArrow(lookup_counts, ngrams.select(*keep, "counts").schema)


def _score_block(
    encoded_block: pa.Table,
    ngram_counts: np.ndarray,
    order: int,
    penalty: float,
    num_model_tokens: int,
    leave_one_out: bool,
) -> pa.Table:
    """Score a block, given the counts of its distinct n-grams in hash order.

    With ``leave_one_out``, the model includes this block, so each document's counts are subtracted.
    """
    block = Block.of(encoded_block, 0)
    doc_indices = block.documents
    num_docs = len(block.lengths)
    end_positions, hashes = zip(*block.ngrams(order))
    inverse = np.unique(np.concatenate(hashes), return_inverse=True)[1]

    # Per token, track the longest observed n-gram's ratio and the context count for the next order.
    context_counts = np.maximum(num_model_tokens - leave_one_out * block.lengths, 1)[
        doc_indices
    ]
    ratio = 1 / context_counts
    backoffs = np.zeros(len(doc_indices))
    for positions, ngram_indices in zip(
        end_positions,
        np.split(inverse, np.cumsum([len(positions) for positions in end_positions])),
    ):
        counts = ngram_counts[ngram_indices]
        if leave_one_out:
            ngram_doc_pairs = ngram_indices * num_docs + doc_indices[positions]
            _, pair_indices, pair_counts = np.unique(
                ngram_doc_pairs, return_inverse=True, return_counts=True
            )
            counts -= pair_counts[pair_indices]
        is_observed = (counts > 0) & (context_counts[positions] > 0)
        ratio[positions[is_observed]] = (
            counts[is_observed] / context_counts[positions[is_observed]]
        )
        backoffs[positions[~is_observed]] += 1
        context_counts[(positions + 1) % len(context_counts)] = counts

    scores = np.log10(ratio) + backoffs * math.log10(penalty)
    return pa.table(
        {
            "doc_id": encoded_block["doc_ids"][0].values,
            "n_tokens": block.lengths,
            "n_backoffs": np.bincount(doc_indices, backoffs, num_docs).astype(np.int64),
            "log10_score": np.bincount(doc_indices, scores, num_docs).astype(float),
        }
    )
