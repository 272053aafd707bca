import numpy as np
import pytest
from pyspark.sql import functions as F

from caskledger.llm.domains import fit_domain_classifier
from caskledger.llm.mixing import fit_mixture
from tests.llm.corpus import documents, edge_case_rows, prose
from tests.support import final_plan, values

DOMAINS = ("en", "de", "fr")
LABELLED_SCHEMA = "text string, domain string"


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (prose(seed, 60, domain), domain) for seed in range(60) for domain in DOMAINS
    ]
    rows += [
        (None, "en"),
        ("", "de"),
        ("no label", None),
        ("other label", "it"),
    ] + rows[:1] * 500
    return fit_domain_classifier(
        spark.createDataFrame(rows, LABELLED_SCHEMA), DOMAINS, examples_per_domain=30
    )


@pytest.fixture(scope="module")
def corpus(spark):
    languages = ["en"] * 7 + ["de"] * 2 + ["fr"]
    rows = [
        (seed, prose(seed, 20 + seed % 70, languages[seed % 10]))
        for seed in range(100, 700)
    ]
    rows += [
        (seed, f"{prose(seed, 30)} {prose(seed, 20, 'de')}") for seed in range(700, 760)
    ]
    return documents(spark, rows)


def domain_tokens(rows, weight_col: str) -> np.ndarray:
    return sum(row[weight_col] * row.tokens * np.array(row.posteriors) for row in rows)


def test_classifies_unseen_texts_and_splits_posteriors_for_mixed_text(classifier):
    texts = [prose(99, 40, domain) for domain in DOMAINS] + [
        f"{prose(98, 60)} {prose(97, 40, 'de')}"
    ]
    *single_domain, mixed_domain = classifier.posteriors(
        [text.encode() for text in texts]
    )
    assert np.diag(single_domain).min() > 0.95
    assert min(mixed_domain[:2]) > 0.1 > mixed_domain[2]


def test_expected_and_sampled_token_counts_match_targets_within_tolerance(
    corpus, classifier
):
    mixture = fit_mixture(
        corpus, classifier, {"en": 2, "de": 3, "fr": 5}, total_tokens=50_000
    )
    rows = mixture.assign(corpus).collect()
    targets = [10_000, 15_000, 25_000]
    assert domain_tokens(rows, "rate") == pytest.approx(targets, abs=10)
    assert domain_tokens(rows, "copies") == pytest.approx(targets, rel=0.15)
    expected = [(row.doc_id, copy) for row in rows for copy in range(1, row.copies + 1)]
    assert values(mixture.draw(corpus.repartition(5)), "doc_id", "copy") == sorted(
        expected
    )


def test_shuffles_only_when_rare_domain_is_heavily_upsampled(spark, corpus, classifier):
    rows = [(seed, prose(seed, 50)) for seed in range(400)] + [
        (400, prose(400, 20, "fr"))
    ]
    docs = documents(spark, rows)
    mixture = fit_mixture(docs, classifier, {"en": 1, "fr": 1})
    [(num_copies,)] = values(mixture.assign(docs).filter("doc_id = 400"), "copies")
    sampled_df = (
        mixture.draw(docs)
        .withColumn("task", F.spark_partition_id())
        .filter("doc_id = 400")
    )
    copy_numbers, partition_ids = zip(*values(sampled_df, "copy", "task"))
    assert num_copies > 300 and copy_numbers == tuple(range(1, num_copies + 1))
    assert len(set(partition_ids)) > 3
    balanced_mixture = fit_mixture(corpus, classifier, {"en": 1, "de": 1, "fr": 1})
    assert "Exchange" not in final_plan(balanced_mixture.draw(corpus))


def test_infeasible_targets_yield_constrained_optimum(corpus, classifier):
    mixture = fit_mixture(corpus, classifier, {"de": 1, "fr": 1}, max_rate=3)
    rows = mixture.assign(corpus).collect()
    total_tokens = sum(row.tokens for row in rows)
    residual = domain_tokens(rows, "rate") - [0, total_tokens / 2, total_tokens / 2]
    assert {0, 3} < {row.rate for row in rows}
    for row in rows:
        gradient = residual @ row.posteriors / total_tokens
        assert abs(gradient) < 0.02 or row.rate == (0 if gradient > 0 else 3)


def test_blank_texts_get_zero_rate_and_empty_input_returns_no_rows(spark, classifier):
    docs = documents(spark, edge_case_rows())
    empty_df = documents(spark, [])
    rows = fit_mixture(docs, classifier, {"en": 1}).assign(docs).collect()
    assert len(rows) == len(edge_case_rows())
    assert [row.rate for row in rows if not (row.text or "").strip()] == [0] * 4
    assert fit_mixture(empty_df, classifier, {"en": 1}).draw(empty_df).isEmpty()


@pytest.mark.parametrize("labelled", [[], [(prose(1, 30), "en")]], ids=["no", "one"])
def test_corpus_is_unchanged_when_domains_lack_training_examples(
    spark, corpus, labelled
):
    classifier = fit_domain_classifier(
        spark.createDataFrame(labelled, LABELLED_SCHEMA), DOMAINS
    )
    mixture = fit_mixture(corpus, classifier, {"en": 1, "de": 4})
    assert values(mixture.assign(corpus).select("copies").distinct()) == [(1,)]


@pytest.mark.parametrize("weights", [{}, {"en": -1, "de": 2}, {"en": 1, "it": 1}])
def test_rejects_invalid_weights(corpus, classifier, weights):
    with pytest.raises(ValueError, match="weights"):
        fit_mixture(corpus, classifier, weights)
