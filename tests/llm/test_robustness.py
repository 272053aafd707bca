"""Test that operator results are independent of extra columns, partitioning and task retries."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from caskledger.llm.personal_data import find_personal_data
from caskledger.llm.repeated_substrings import remove_repeats
from caskledger.llm.simhash import group_near_duplicates
from caskledger.llm.stupid_backoff import score_documents
from caskledger.llm.voronoi_search import top_inner_products
from tests.llm.corpus import documents, edge_case_rows, prose
from tests.support import assert_same_rows

# Names that collide with columns created by the operators.
CONFLICTING_COLUMNS = "key row at start end lead cut kept block shard cell score rank count spans root".split()


def nearest(docs):
    vectors_df = docs.withColumns(
        {"vec_id": F.col("doc_id"), "vector": F.array(F.length("text"))}
    )
    return top_inner_products(vectors_df, vectors_df, k=2)


@pytest.mark.parametrize(
    "operator",
    [
        find_personal_data,
        remove_repeats,
        group_near_duplicates,
        score_documents,
        nearest,
    ],
)
def test_results_unaffected_by_column_name_conflicts_and_task_retries(
    spark, configure, operator
):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if not TaskContext.get().attemptNumber():
                raise OSError("executor lost")

    # The email addresses are synthetic.
    rows = [
        (seed, f"{prose(seed % 15, 90)} kim{seed % 20}@mail.example")
        for seed in range(40)
    ]
    docs = documents(spark, rows + edge_case_rows())
    baseline_df = operator(docs)
    expected = baseline_df.collect()

    configure({"spark.sql.shuffle.partitions": "5"})
    extra_columns_df = docs.coalesce(2).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("theirs"))
    )
    result_df = operator(
        extra_columns_df.mapInArrow(fail_on_first_attempt, extra_columns_df.schema)
    )
    assert_same_rows(result_df.select(baseline_df.columns).collect(), expected)
