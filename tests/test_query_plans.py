"""Tests for the main queries' physical plans, which determine how they scale on a large cluster."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caskledger.catalog import QUERIES
from tests.support import final_plan, values


def get_query_plan(spark, folders, name: str) -> str:
    return final_plan(QUERIES[name](spark, folders["awkward"]))


def test_top_n_pushes_down_filters_prunes_columns_and_avoids_global_sort(
    spark, folders, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_query_plan(spark, folders, "top_products_profit")
    assert "GreaterThan(sales_quantity,0)" in plan and "GreaterThan(quantity,0)" in plan
    assert "inventory_id" not in plan and "sales_date" not in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_each_fact_table_is_shuffled_once_after_partial_aggregation(
    spark, folders, as_if_large
):
    plan = get_query_plan(spark, folders, "product_pnl")
    shuffle_inputs = re.findall(r"Exchange hashpartitioning\(brand.*\n(.*)", plan)
    assert len(shuffle_inputs) == 2 and all(
        "partial_sum" in node for node in shuffle_inputs
    )


@pytest.mark.parametrize("name", ["fact_sales", "fact_purchases"])
def test_fact_tables_are_built_without_shuffle_or_sort(
    spark, folders, as_if_large, name
):
    assert not re.search(
        "ShuffleQueryStage|Sort|Window", get_query_plan(spark, folders, name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "drop_brands",
        "fact_inventory",
        "sale_cost_as_of",
        "product_match_candidates",
        "sales_cube",
        "audit_sample",
        "stranded_stock",
    ],
)
def test_large_tables_avoid_broadcast_cross_join_and_single_partition(
    spark, folders, as_if_large, name
):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition", get_query_plan(spark, folders, name)
    )


@pytest.mark.parametrize("name", ["stockout_spells", "moving_average_cost"])
@pytest.mark.parametrize("hot_lines", [0, 400])
def test_stock_history_queries_keep_partition_size_bounded(
    worked, configure, name, hot_lines
):
    sales = [{"inventory_id": str(i)} for i in range(400)] + [{}] * hot_lines
    expected = values(worked(QUERIES[name], retail_sales=sales, purchases=[{}]))
    configure({"spark.caskledger.taskRows": "20", "spark.caskledger.hotGroupRows": "0"})
    actual_df = worked(QUERIES[name], retail_sales=sales, purchases=[{}])
    rows = values(actual_df.withColumn("task", F.spark_partition_id()))
    assert [row[:-1] for row in rows] == expected
    assert max(Counter(row[-1] for row in rows).values()) <= 40
