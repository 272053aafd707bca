import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from caskledger.storage.scratch import materialize
from tests.llm.corpus import junk, edge_case_rows, prose
from tests.llm.test_personal_data import reference_sanitise
from tests.support import values

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LANGUAGES = ("en", "en", "en", "de", "fr", "es")
BENCHMARK_ITEM = prose(5000, 40)
JUNK = range(300, 330)
COPY = 400
LEAK = 401
PRIVATE = 402
PRIVATE_TEXT = f"{prose(PRIVATE, 90)} Th er on an re he in ed."


def write_corpus(spark, folder, texts: list[tuple]) -> str:
    rows = [
        (i, text, LANGUAGES[(i or 0) % 6], None, len(text or "") or None)
        for i, text in texts
    ]
    labels = [(doc_id, 1, 0) for doc_id, _ in texts[:120]] + [
        (300, None, None),
        (None, 1, 0),
    ]
    tables = {
        "documents": spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for table_name, df in tables.items():
        df.coalesce(2).write.parquet(str(folder / f"{table_name}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> list:
    """Return the input and each stage's output, with column names that collide with the operators'."""
    texts = [(seed, prose(seed, 40 + seed, LANGUAGES[seed % 6])) for seed in range(240)]
    texts += [(seed, junk(seed, 80)) for seed in JUNK] + edge_case_rows()
    texts += [(COPY, texts[4][1]), (LEAK, f"{prose(LEAK, 50)} {BENCHMARK_ITEM}")]
    # The name and email address are synthetic.
    texts.append((PRIVATE, f"{PRIVATE_TEXT} Quuxley kim@mail.example"))
    corpus_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), texts)
    conflicting_columns = "key row count score fingerprint words leaks spans new member rate copy a.b".split()
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    stage_dfs = [docs.withColumns(dict.fromkeys(conflicting_columns, F.lit("theirs")))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    return stage_dfs


def test_each_filter_drops_only_targeted_documents(stages):
    ids_by_stage = [
        {i for (i,) in values(docs, "doc_id") if i in range(1000)}
        for docs in stages[:5]
    ]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [set(JUNK), {COPY}, {LEAK}, set()]


def test_modifies_only_text_containing_pii(stages):
    doc_ids, texts = zip(*stages[3].select("doc_id", "text").fillna("").collect())
    redacted_text = reference_sanitise(texts)[doc_ids.index(PRIVATE)]
    assert redacted_text.endswith(" Th er on an re he in ed. [REDACTED] [EMAIL]")
    changed_df = stages[4].exceptAll(stages[0])
    assert values(changed_df, "doc_id", "text", "n_chars") == [
        (PRIVATE, redacted_text, len(redacted_text))
    ]


def test_all_stages_except_last_preserve_schema(stages):
    assert all(docs.dtypes == stages[0].dtypes for docs in stages[:-1])


def test_mixing_stage_samples_from_sanitised_documents(stages):
    assert set(values(stages[5], "doc_id", "text")) < set(
        values(stages[4], "doc_id", "text")
    )
    assert not stages[5].filter("copy > 1").isEmpty()


def test_failed_run_resumes_unless_source_tables_changed(spark, tmp_path, monkeypatch):
    stage_calls = []

    def drop_first_document(spark, docs, sf_dir):
        stage_calls.append("first")
        return docs.filter("doc_id != 1")

    def fail_once(spark, docs, sf_dir):
        stage_calls.append("second")
        return (
            docs.filter(F.raise_error(F.lit("stopped")).isNull())
            if len(stage_calls) == 2
            else docs
        )

    def run_and_collect_ids() -> list[tuple]:
        return values(
            corpus_pipeline.run(spark, corpus_dir, str(tmp_path / "stages")), "doc_id"
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", drop_first_document), ("second", fail_once)],
    )
    corpus_dir = write_corpus(spark, tmp_path, [(1, "one"), (2, "two")])
    with pytest.raises(Exception, match="stopped"):
        run_and_collect_ids()
    assert run_and_collect_ids() == [(2,)] and stage_calls == [
        "first",
        "second",
        "second",
    ]

    new_docs = spark.createDataFrame([(3, "three", "en", None, 5)], DOCUMENTS_SCHEMA)
    new_docs.write.parquet(f"{corpus_dir}/documents.parquet", mode="append")
    assert run_and_collect_ids() == [(2,), (3,)] and stage_calls[3:] == [
        "first",
        "second",
    ]


def test_empty_input_returns_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
