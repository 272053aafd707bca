import pytest

from caskledger.llm.quality import (
    ACCEPT_THRESHOLD,
    FEATURES,
    fit_quality,
    text_features,
)
from tests.llm.corpus import documents, junk, edge_case_rows, prose


def trusted(spark, doc_ids):
    return spark.createDataFrame(zip(doc_ids), "doc_id long")


def score_documents(spark, model, rows) -> list[float]:
    return [
        score for (score,) in documents(spark, rows).select(model.score()).collect()
    ]


@pytest.mark.parametrize("good", [120, 300, 380, 400])
def test_learns_classifier_and_class_prior_without_negative_labels(spark, good):
    rows = [
        (seed, (prose if seed < good else junk)(seed, 30 + seed % 90))
        for seed in range(400)
    ]
    model = fit_quality(documents(spark, rows), trusted(spark, range(0, good, 3)))
    assert model.prior == pytest.approx(good / 400, abs=0.03)
    held_out_seeds = range(1000, 1030)
    assert (
        min(
            score_documents(
                spark, model, [(seed, prose(seed, 60)) for seed in held_out_seeds]
            )
        )
        >= ACCEPT_THRESHOLD
    )
    if good < 400:
        assert (
            max(
                score_documents(
                    spark, model, [(seed, junk(seed, 60)) for seed in held_out_seeds]
                )
            )
            < ACCEPT_THRESHOLD
        )


def test_trusted_documents_define_positive_class(spark):
    rows = [
        (seed, prose(seed, 50).upper() if seed % 2 else prose(seed, 50))
        for seed in range(200)
    ]
    model = fit_quality(documents(spark, rows), trusted(spark, range(1, 100, 2)))
    assert [
        score >= ACCEPT_THRESHOLD for score in score_documents(spark, model, rows)
    ] == [False, True] * 100


def test_learns_to_reject_mildly_corrupted_text(spark):
    def generate_text(seed: int) -> str:
        # Synthetic data: every fourth text has one in six words uppercased.
        words = prose(seed, 120).split()
        return " ".join(
            w.upper() if seed % 4 == i % 6 == 0 else w for i, w in enumerate(words)
        )

    rows = [(seed, generate_text(seed)) for seed in range(400)]
    assert max(max(text_features(text.encode())) for _, text in rows) < 0.25
    model = fit_quality(documents(spark, rows), trusted(spark, range(1, 400, 2)))
    assert model.prior == pytest.approx(0.75, abs=0.03)
    accepted = [
        score >= ACCEPT_THRESHOLD for score in score_documents(spark, model, rows)
    ]
    assert accepted == [False, True, True, True] * 100


def test_scores_edge_case_rows_and_treats_null_as_empty_text(spark):
    model = fit_quality(
        documents(spark, edge_case_rows()), trusted(spark, [9005, 9005, 9006, None, 1])
    )
    scores = score_documents(spark, model, edge_case_rows())
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]
    for _, text in edge_case_rows():
        features = text_features((text or "").encode())
        assert len(features) == len(FEATURES) and all(
            0 <= value <= 1 for value in features
        )


@pytest.mark.parametrize("rows", [[], [(1, "some text")]])
def test_returns_neutral_score_without_trusted_documents(spark, rows):
    model = fit_quality(documents(spark, rows), trusted(spark, [2]))
    assert score_documents(spark, model, [(3, junk(3, 50))]) == [0.5]
