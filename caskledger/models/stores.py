"""Store segmentation and assortment recommendations based on similar stores.

The ``sales`` and ``purchases`` inputs must contain only valid lines.
"""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskledger.functions.money import divide_to_cents, to_money, sum_or_zero
from caskledger.operators.joins import lookup_join, union_by_name
from caskledger.operators.running import top_n_per_group, add_running_sums
from caskledger.operators.skew import has_hot_group
from caskledger.plans.reports import DROP_BRANDS
from caskledger.session import run_concurrently
from caskledger.storage.scratch import materialize

# Each feature is the fraction of a store's units sold that meet the condition.
SALES_MIX_FEATURES = {
    "spirits_share": "classification = 1",
    "premium_share": "sales_price >= 20",
    "large_share": "volume >= 1000",
}

# k-means converges to a local optimum, so keep the best of this many runs.
NUM_RESTARTS = 3


def cluster_stores(sales: DataFrame, num_segments: int = 4) -> DataFrame:
    """Cluster stores by sales mix. Segments are numbered in order of their lowest store ID."""
    units = F.col("sales_quantity")
    feature_cols = [
        (sum_or_zero(F.when(F.expr(condition), units)) / F.sum(units)).alias(name)
        for name, condition in SALES_MIX_FEATURES.items()
    ]
    stores = materialize(
        sales.filter(F.col("store").isNotNull()).groupBy("store").agg(*feature_cols)
    )
    centroids = stores.select(*SALES_MIX_FEATURES).distinct().take(num_segments + 1)
    if not centroids:
        return stores.withColumn("segment", F.lit(1))
    if len(centroids) > num_segments:
        centroids = _fit_centroids(stores, num_segments)
    clustered = stores.withColumn("cluster", _nearest_centroid(centroids))
    # Safe to collect: one row per segment.
    min_stores = (
        clustered.groupBy("cluster").agg(F.min("store").alias("store")).collect()
    )
    cluster_order = [
        row.cluster for row in sorted(min_stores, key=lambda row: row.store)
    ]
    segment = F.array_position(F.lit(cluster_order), F.col("cluster")).cast("int")
    return clustered.withColumn("segment", segment).drop("cluster")


def suggest_assortment(
    sales: DataFrame,
    purchases: DataFrame,
    end_inventory: DataFrame,
    brand_pnl: DataFrame,
    max_per_store: int = 5,
    num_segments: int = 4,
) -> DataFrame:
    """Recommend the most profitable brands in each store's segment that it does not carry.

    A store carries a brand if it sold it or has it in stock. ``expected_profit`` is the brand's
    revenue per store in the segment times its chain-wide margin. Brands with no recorded cost are
    excluded because their margin is misleading. ``replaces_brand`` pairs the top suggestion with
    the drop candidate on which the store lost the most, and so on until the candidates run out.
    """
    store_segments = cluster_stores(sales, num_segments).select("store", "segment")
    brand_pnl = materialize(brand_pnl)
    carried_brands = materialize(
        lookup_join(
            _get_carried_brands(sales, purchases, end_inventory),
            store_segments,
            ["store"],
            "inner",
        )
    )
    rankings = _rank_segment_brands(carried_brands, store_segments, brand_pnl)

    carried_ranks = lookup_join(carried_brands, rankings, ["segment", "brand"], "inner")
    available_ranks = _first_available_ranks(
        union_by_name(
            carried_ranks.select("store", "segment", "place"),
            store_segments.withColumn("place", F.lit(0)),
        ),
        max_per_store,
    )
    drop_candidates = DROP_BRANDS.run(brand_pnl).select("brand")
    unprofitable = lookup_join(
        carried_brands.filter("profit < 0"), drop_candidates, ["brand"], "left_semi"
    )
    to_drop = top_n_per_group(
        unprofitable, ["store"], ["profit", "brand"], max_per_store
    ).selectExpr(
        "store", "position", "brand AS replaces_brand", "profit AS replaced_profit"
    )
    return (
        lookup_join(available_ranks, rankings, ["segment", "place"], "inner")
        .join(to_drop, ["store", "position"], "left")
        .drop("place")
    )


def _fit_centroids(stores: DataFrame, num_segments: int) -> list[Sequence[float]]:
    features_df = stores.select(
        array_to_vector(F.array(*SALES_MIX_FEATURES)).alias("features")
    )

    def fit_kmeans(seed: int) -> tuple[int, float, KMeansModel]:
        model = KMeans(
            k=num_segments, seed=seed, initSteps=num_segments, maxIter=500, tol=1e-6
        ).fit(features_df)
        num_empty_clusters = num_segments - sum(
            size > 0 for size in model.summary.clusterSizes
        )
        return num_empty_clusters, model.summary.trainingCost, model

    results = run_concurrently(stores.sparkSession, fit_kmeans, range(NUM_RESTARTS))
    return min(results, key=lambda result: result[:2])[2].clusterCenters()


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    distances = F.array(
        *[
            sum(
                (F.col(name) - float(value)) ** 2
                for name, value in zip(SALES_MIX_FEATURES, centroid)
            )
            for centroid in centroids
        ]
    )
    return F.array_position(distances, F.array_min(distances))


def _get_carried_brands(
    sales: DataFrame, purchases: DataFrame, end_inventory: DataFrame
) -> DataFrame:
    """Return the brands each store carries, with store-level revenue and profit."""
    keys = ["store", "brand"]
    lines = union_by_name(
        sales.select(*keys, "sales_dollars", "excise_tax"),
        purchases.select(*keys, "dollars"),
        end_inventory.select(*keys, "on_hand"),
    )
    profit = (
        sum_or_zero("sales_dollars")
        - sum_or_zero("excise_tax")
        - sum_or_zero("dollars")
    )
    return (
        lines.dropna(subset=keys)
        .groupBy(keys)
        .agg(
            F.sum("sales_dollars").alias("revenue"),
            to_money(profit).alias("profit"),
            F.max("on_hand").alias("on_hand"),
        )
        .filter("revenue IS NOT NULL OR on_hand > 0")
    )


def _rank_segment_brands(
    carried_brands: DataFrame, store_segments: DataFrame, brand_pnl: DataFrame
) -> DataFrame:
    """Rank all profitable brands sold in each segment by expected profit, as ``place``."""
    margins = brand_pnl.filter("gross_margin_pct > 0 AND total_cogs > 0").select(
        "brand", "gross_margin_pct"
    )
    # Safe to broadcast: one row per segment.
    segment_sizes = F.broadcast(
        store_segments.groupBy("segment").agg(F.count("*").alias("segment_stores"))
    )
    score = to_money("revenue") * F.col("gross_margin_pct")
    scored = materialize(
        carried_brands.groupBy("segment", "brand")
        .agg(
            F.count("revenue").alias("selling_stores"),
            F.sum("revenue").alias("revenue"),
        )
        .filter("revenue > 0")
        .join(margins, "brand")
        .join(segment_sizes, "segment")
        .select(
            "segment",
            "brand",
            "selling_stores",
            "segment_stores",
            "gross_margin_pct",
            divide_to_cents(score, F.col("segment_stores") * 100).alias(
                "expected_profit"
            ),
            score.alias("score"),
        )
    )
    order_by = [F.desc("score"), "brand"]
    is_skewed = has_hot_group(scored, ["segment"])
    return add_running_sums(
        scored, ["segment"], order_by, {"place": F.lit(1)}, is_skewed
    ).drop("score")


def _first_available_ranks(carried_ranks: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` ranks whose brands each store does not carry; rank 0 is a sentinel.

    Each result is at most ``n`` ranks after a carried rank or the sentinel, so only those
    candidates are generated. This avoids joining every store to its segment's full ranking.
    """
    candidates = (
        carried_ranks.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(n))))
        .groupBy("store", "segment", (F.col("place") + F.col("step")).alias("place"))
        .agg(F.min("step").alias("step"))
    )
    return top_n_per_group(
        candidates.filter("step > 0").drop("step"), ["store"], ["place"], n
    )
