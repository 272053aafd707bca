"""Test every query on edge-case and empty tables. All texts, addresses and vectors are synthetic."""

import math

import pytest
from pyspark.sql import functions as F

from caskledger.llm import queries
from tests.llm.corpus import junk, edge_case_rows, prose
from tests.support import assert_same_rows

BENCHMARK_ITEM = prose(77, 30)
TEXTS = [(seed, prose(seed % 25, 80, ("en", "de")[seed % 2])) for seed in range(60)]
TEXTS += [
    (60, junk(60, 50)),
    (61, f"{prose(61, 20)} {BENCHMARK_ITEM} kim@mail.example"),
    *edge_case_rows(),
]
URLS = [
    None,
    "",
    "no scheme",
    "://",
    "HTTP://A.Example.NET/en/?q#f",
    "http://ü.org/fr/\n",
]
VECTORS = [
    None,
    [],
    [None],
    [math.nan],
    [3e38, -3e38],
    [0.5, 0.25],
    [0.5, 0.25],
    [-1.0, 0.0, 1.0],
]
TABLES = {
    "documents": (
        "doc_id long, text string, lang string, source string, n_chars long",
        [
            (i, text, ("en", "de", None, "xx")[(i or 0) % 4], None, None)
            for i, text in TEXTS
        ],
    ),
    "labels": (
        "doc_id long, quality int, toxic int",
        [
            *((i % 30, 1, None) for i in range(40)),
            (None, 1, 0),
            (60, 0, 1),
            (5, None, None),
        ],
    ),
    "benchmark": (
        "item_id long, text string",
        [(1, BENCHMARK_ITEM), (1, BENCHMARK_ITEM), (None, None), (2, "")],
    ),
    "pages": (
        "page_id long, url string, html string",
        [
            (page_id, URLS[i % len(URLS)], text)
            for i, (page_id, text) in enumerate(TEXTS)
        ],
    ),
    "embeddings": (
        "vec_id long, embedding array<float>",
        [(None, [1.0]), *((100 * i, vector) for i, vector in enumerate(VECTORS))],
    ),
}
# Names that collide with output, intermediate or other tables' columns, or that need escaping.
CONFLICTING_COLUMNS = (
    "Key row text doc_id size item words shingle weight host path rule Verdict keys vector cell "
    "rank score held_out predicted trusted features label Domain tokens rate copies posteriors "
    "spans leaks kept removed fingerprint component_id original count block a.b `"
).split()
# Five vectors are valid, and each has the other four as nearest neighbours.
EXPECTED_ROW_COUNTS = {
    queries.warc_round_trip: len(TEXTS),
    queries.url_verdicts: len(TEXTS),
    queries.domain_mixing_rates: len(TEXTS),
    queries.nearest_embeddings: 20,
    queries.personal_data_spans: len(TEXTS),
    queries.quality_scores: len(TEXTS),
    queries.language_model_scores: len(TEXTS),
    queries.simhash_components: len(TEXTS),
    queries.benchmark_leaks: len(TEXTS),
    queries.repeated_substrings: len(TEXTS),
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("odd")
    for table_name, (schema, rows) in TABLES.items():
        df = spark.createDataFrame(rows, schema).coalesce(1)
        extra_columns = {
            column: F.lit("theirs")
            for column in CONFLICTING_COLUMNS
            if column not in df.columns
        }
        variants = {
            "plain": df,
            "cluttered": df.withColumns(extra_columns),
            "empty": df.limit(0),
        }
        for variant, variant_df in variants.items():
            variant_df.write.parquet(str(root / variant / f"{table_name}.parquet"))
    return root


@pytest.mark.parametrize("query", EXPECTED_ROW_COUNTS, ids=lambda query: query.__name__)
def test_query_returns_all_rows_regardless_of_extra_columns(spark, root, query):
    baseline_df, extra_columns_df, empty_df = (
        query(spark, str(root / variant)) for variant in ("plain", "cluttered", "empty")
    )
    expected = baseline_df.collect()
    assert len(expected) == EXPECTED_ROW_COUNTS[query]
    assert_same_rows(extra_columns_df.collect(), expected)
    assert empty_df.collect() == []
    assert extra_columns_df.dtypes == empty_df.dtypes == baseline_df.dtypes
