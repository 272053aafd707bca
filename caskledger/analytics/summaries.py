"""Sales line summaries: sketches, heavy hitters and an audit sample.

``sales`` must contain only valid lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskledger.functions.dates import month_of
from caskledger.operators.joins import lookup_join, union_by_name
from caskledger.operators.sampling import sample_per_group

# 2^14 registers: at most 16 KB per sketch, with a standard error below 1%.
SKETCH_PRECISION = 14
# Limits the quantile rank error to 0.1% of a brand's rows.
QUANTILE_ACCURACY = 1000


def stock_sketches(sales: DataFrame) -> DataFrame:
    """Build a storable, mergeable HLL sketch of the inventory IDs sold per vendor and month."""
    # Hash the IDs first because the sketch ignores empty strings.
    id_sketch = F.hll_sketch_agg(F.xxhash64("inventory_id"), SKETCH_PRECISION)
    return (
        sales.dropna(subset=["inventory_id", "vendor_no", "sales_date"])
        .groupBy("vendor_no", month_of("sales_date").alias("month"))
        .agg(F.count("*").alias("row_count"), id_sketch.alias("ids"))
    )


def estimate_active_stock(sketches: DataFrame) -> DataFrame:
    """Estimate distinct IDs per vendor and month, plus an all-time rollup with a null month."""
    all_time = sketches.groupBy("vendor_no").agg(
        F.sum("row_count").alias("row_count"), F.hll_union_agg("ids").alias("ids")
    )
    return union_by_name(sketches, all_time).select(
        "vendor_no",
        "month",
        "row_count",
        F.hll_sketch_estimate("ids").alias("active_ids"),
    )


def sale_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of sales line value per brand."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "sales_dollars", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return sales.groupBy("brand").agg(
        F.count("*").alias("row_count"),
        *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
    )


def frequent_brands_per_store(sales: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the brands that account for at least ``min_percent`` of a store's sales lines.

    Partial aggregation before the shuffle makes exact counts as cheap as approximate ones.
    """
    brand_counts = (
        sales.dropna(subset=["store", "brand"]).groupBy("store", "brand").count()
    )
    store_counts = brand_counts.groupBy("store").agg(F.sum("count").alias("store_rows"))
    return (
        lookup_join(brand_counts, store_counts, ["store"], nulls_match=True)
        .filter(F.col("count") * 100 >= F.col("store_rows") * min_percent)
        .select("store", "brand", "store_rows", F.col("count").alias("estimated_rows"))
    )


def audit_sample(sales: DataFrame, per_store: int = 25, seed: int = 0) -> DataFrame:
    """Draw a reproducible sample stratified by store; ``weight`` scales it to the population."""
    lines = sales.select(
        "store", "inventory_id", "sales_date", "sales_quantity", "sales_dollars"
    )
    store_counts = lines.groupBy("store").agg(F.count("*").alias("store_rows"))
    sample = sample_per_group(lines, ["store"], per_store, seed)
    weight = F.col("store_rows") / F.least("store_rows", F.lit(per_store))
    return lookup_join(sample, store_counts, ["store"], nulls_match=True).withColumn(
        "weight", weight
    )
