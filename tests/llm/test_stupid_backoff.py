import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caskledger.llm.ngram_blocks import pack_counts, unpack_counts
from caskledger.llm.stupid_backoff import ShardingConfig, score_documents
from tests.llm.corpus import documents, edge_case_rows
from tests.support import assert_same_rows, values

SCORE_COLUMNS = ("doc_id", "n_tokens", "n_backoffs", "log10_score")
SMALL_SHARDS = ShardingConfig(block_bytes=500, ngrams_per_shard=5000, waves=2)


def words_of(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()))


def ngram_counts(texts, order: int) -> Counter:
    """Count all n-grams up to ``order``. The empty n-gram holds the total word count."""
    counts = Counter()
    for words in map(words_of, texts):
        counts[()] += len(words)
        for size in range(1, order + 1):
            counts.update(words[i : i + size] for i in range(len(words) - size + 1))
    return counts


def reference_score(
    text: str | None, counts: Counter, held_out: Counter, order: int
) -> tuple:
    words = words_of(text)
    backoffs = 0
    log_score = 0.0
    for end in range(1, len(words) + 1):
        ngram = words[max(0, end - order) : end]
        while ngram and counts[ngram] == held_out[ngram]:
            ngram, backoffs = ngram[1:], backoffs + 1
        frequency = counts[ngram] - held_out[ngram] if ngram else 1
        log_score += math.log10(
            frequency / max(1, counts[ngram[:-1]] - held_out[ngram[:-1]])
        )
    return len(words), backoffs, log_score + backoffs * math.log10(0.4)


def random_documents(seed: int) -> list[tuple[int, str]]:
    rng = random.Random(seed)
    vocabulary = [f"W{i}" for i in range(60)]
    zipf_weights = [1 / rank for rank in range(1, 61)]
    texts = (
        rng.choices(vocabulary, zipf_weights, k=rng.randrange(70)) for _ in range(60)
    )
    return list(enumerate(map(" ".join, texts)))


def test_score_matches_hand_computed_example(spark):
    model_df = documents(
        spark, [(1, "the cat sat"), (2, "the cat ran"), (3, "a dog sat down")]
    )
    actual = score_documents(
        documents(spark, [(7, "The cat sat down here")]), model_df
    ).first()
    expected = (2 / 10) * (2 / 2) * (1 / 2) * (0.4 * 1 / 2) * (0.4**3 / 10)
    assert actual.log10_score == pytest.approx(math.log10(expected))
    assert actual.perplexity == pytest.approx(expected ** (-1 / 5))


@pytest.mark.parametrize("order", [1, 3, 4])
def test_leave_one_out_scores_match_reference(spark, order):
    rows = random_documents(order) + edge_case_rows()
    counts = ngram_counts((text for _, text in rows), order)
    expected = [
        (i, *reference_score(t, counts, ngram_counts([t], order), order))
        for i, t in rows
    ]
    scored_df = score_documents(
        documents(spark, rows), order=order, sharding=SMALL_SHARDS
    )
    assert_same_rows(values(scored_df, *SCORE_COLUMNS), expected)


@pytest.mark.parametrize(
    "model", [random_documents(8), []], ids=["other texts", "no texts"]
)
def test_scores_with_separate_training_corpus_match_reference(spark, model):
    rows = random_documents(9)
    counts = ngram_counts((text for _, text in model), 3)
    scored_df = score_documents(
        documents(spark, rows), documents(spark, model), sharding=SMALL_SHARDS
    )
    expected = [
        (doc_id, *reference_score(text, counts, Counter(), 3)) for doc_id, text in rows
    ]
    assert_same_rows(values(scored_df, *SCORE_COLUMNS), expected)


@pytest.mark.parametrize(
    "model", [None, random_documents(6)], ids=["own texts", "other texts"]
)
def test_striping_does_not_change_scores(spark, model):
    rows = random_documents(5) + [(100 + i, "w0 w1 w0 " * 20) for i in range(30)]
    counts = ngram_counts((text for _, text in model or rows), 3)
    expected = [
        (
            doc_id,
            *reference_score(text, counts, ngram_counts([] if model else [text], 3), 3),
        )
        for doc_id, text in rows
    ]
    striped_config = ShardingConfig(block_bytes=500, waves=1, blocks_per_stripe=4)
    model_df = documents(spark, model) if model else None
    scored_df = score_documents(
        documents(spark, rows), model_df, sharding=striped_config
    )
    assert_same_rows(values(scored_df, *SCORE_COLUMNS), expected)


def test_null_text_has_null_perplexity_and_empty_input_returns_no_rows(spark):
    assert values(score_documents(documents(spark, [(1, None)]))) == [
        (1, 0, 0, 0.0, None)
    ]
    assert score_documents(documents(spark, [])).isEmpty()


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**63 - 1)))
def test_packed_counts_round_trip(counts):
    offsets = np.array([0, len(counts) // 2, len(counts)])
    packed = pa.chunked_array([pack_counts(np.array(counts, np.int64), offsets)])
    assert unpack_counts(packed).tolist() == counts
