import pytest
from pyspark.sql import functions as F

from caskledger.llm.screening import bloom_prefilter
from tests.support import values


def make_hashes(spark, count: int):
    return spark.range(count).withColumn("hash", F.xxhash64("id"))


@pytest.mark.parametrize(("stated", "most_wrong"), [(5000, 1000), (0, 95_000)])
def test_no_false_negatives_and_few_false_positives_unless_saturated(
    spark, stated, most_wrong
):
    filtered_df = bloom_prefilter(
        make_hashes(spark, 100_000), make_hashes(spark, 5000), "hash", stated
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 5000)", "count_if(id >= 5000)"
    ).first()
    assert true_positives == 5000 and false_positives <= most_wrong


def test_keeps_duplicates_and_drops_nulls(spark):
    df = spark.createDataFrame(zip([None, 0, -(2**63), 7, 7]), "hash long")
    assert values(bloom_prefilter(df, df, "hash", 5)) == [(-(2**63),), (0,), (7,), (7,)]
    assert bloom_prefilter(df, df.limit(0), "hash", 0).isEmpty()
