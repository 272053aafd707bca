"""Validate queries on the sample corpus against SQL, brute-force references or held-out labels."""

import hashlib
import zlib

import duckdb
import pytest

from caskledger.llm import plain_sql, queries
from tests.llm.corpus import documents, prose
from tests.llm.test_personal_data import reference_identifiers
from tests.llm.test_repeated_substrings import brute_force
from tests.llm.test_simhash import reference_fingerprint
from tests.llm.test_stupid_backoff import SCORE_COLUMNS, ngram_counts, reference_score
from tests.support import assert_same_rows, data_dir, values


def select(statement: str, scale: str = "sf0.01") -> list[tuple]:
    connection = duckdb.connect()
    for table_name in ("documents", "pages", "embeddings", "benchmark", "labels"):
        connection.read_parquet(f"{data_dir(scale)}/{table_name}.parquet").create_view(
            table_name
        )
    return connection.sql(statement).fetchall()


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str]]:
    return select("SELECT doc_id, text FROM documents", "sf0.001")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.warc_round_trip, plain_sql.WARC_ROUND_TRIP),
        (queries.url_verdicts, plain_sql.URL_VERDICTS),
        (queries.nearest_embeddings, plain_sql.NEAREST_EMBEDDINGS),
    ],
    ids=["warc", "urls", "embeddings"],
)
def test_query_matches_reference_sql(spark, query, statement):
    assert_same_rows(query(spark, data_dir("sf0.01")).collect(), select(statement))


def test_quality_predictions_match_held_out_labels(spark):
    rows_by_id = {
        row.doc_id: row
        for row in queries.quality_scores(spark, data_dir("sf0.01")).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % i) % 5 == 0)
        for i, row in rows_by_id.items()
    )
    for quality in (0, 1):
        labelled_ids = select(f"SELECT doc_id FROM labels WHERE quality = {quality}")
        correct = [
            rows_by_id[i].predicted == quality
            for (i,) in labelled_ids
            if rows_by_id[i].held_out
        ]
        assert sum(correct) >= 0.9 * len(correct) > 0


def test_pii_counts_and_span_hashes_match_reference(spark):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = reference_identifiers(text)
        counts = map(
            [kind for kind, _, _ in spans].count, ("email", "ip", "card", "phone")
        )
        return (
            doc_id,
            *counts,
            sha256(",".join("%s:%d:%d" % span for span in spans).encode()),
        )

    actual = (
        queries.personal_data_spans(spark, data_dir("sf0.01")).drop("spans").collect()
    )
    rows = select("SELECT doc_id, text FROM documents")
    assert_same_rows(actual, [build_expected_row(*row) for row in rows])


def test_flags_exactly_the_documents_containing_benchmark_items(spark):
    contaminated_df = queries.benchmark_leaks(spark, data_dir("sf0.01")).where(
        "contaminated"
    )
    reference_sql = """SELECT DISTINCT doc_id FROM documents d
                 JOIN benchmark b ON contains(lower(d.text), lower(b.text))"""
    assert_same_rows(values(contaminated_df, "doc_id"), select(reference_sql))


def test_sampling_rates_achieve_target_language_weights(spark):
    rates = queries.domain_mixing_rates(spark, data_dir("sf0.01")).toPandas()
    for language, weight in queries.LANGUAGE_WEIGHTS.items():
        expected_tokens = (rates.rate * rates.tokens * rates[f"p_{language}"]).sum()
        assert expected_tokens / rates.tokens.sum() == pytest.approx(weight, abs=1e-3)


def test_fingerprints_are_sixteen_hex_digits(spark, texts):
    result_df = queries.simhash_components(spark, data_dir("sf0.001"))
    expected = [
        (doc_id, f"{reference_fingerprint(text):016x}") for doc_id, text in texts
    ]
    assert_same_rows(values(result_df, "doc_id", "fingerprint"), expected)


def test_repeated_substrings_match_brute_force(spark, texts):
    byte_lengths = [len(text.encode()) for _, text in texts]
    expected = [
        (
            doc_id,
            num_bytes,
            num_bytes - len(retained_bytes),
            len(spans),
            sha256(retained_bytes),
            bool(spans),
        )
        for num_bytes, (doc_id, retained_bytes, spans) in zip(
            byte_lengths, brute_force(texts, 400)
        )
    ]
    assert_same_rows(
        queries.repeated_substrings(spark, data_dir("sf0.001")).collect(), expected
    )


def test_flags_repeated_substrings_regardless_of_document_length(spark, tmp_path):
    # All texts are synthetic.
    shared = prose(1, 100)[:400]
    too_short = prose(2, 100)[:399]
    repeated = prose(3, 100)
    with_repeats = [
        f"<{shared}>",
        f"{prose(4, 2000)}[{shared}]",
        f"{repeated} and again: {repeated}",
    ]
    without_repeats = [f"<{too_short}>", f"[{too_short}]", prose(5, 3000), "", None]
    documents(spark, enumerate(with_repeats + without_repeats)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.repeated_substrings(spark, str(tmp_path))
    expected = [True] * len(with_repeats) + [False] * len(without_repeats)
    assert values(result_df, "doc_id", "has_repeats") == list(enumerate(expected))


def test_language_model_scores_match_brute_force(spark, texts):
    counts = ngram_counts((text for _, text in texts), 3)
    expected = [
        (i, *reference_score(text, counts, ngram_counts([text], 3), 3))
        for i, text in texts
    ]
    result_df = queries.language_model_scores(spark, data_dir("sf0.001"))
    assert_same_rows(values(result_df, *SCORE_COLUMNS), expected)
