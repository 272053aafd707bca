"""Entity resolution for products and vendors with multiple names or numbers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskledger.operators.components import find_connected_components
from caskledger.operators.joins import lookup_join, union_by_name
from caskledger.operators.running import top_n_per_group
from caskledger.operators.similarity import fuzzy_match_labels
from caskledger.schemas import PRODUCT_KEYS, VENDOR_COLUMNS
from caskledger.storage.scratch import materialize


def product_match_candidates(
    sales: DataFrame, purchases: DataFrame, max_edits: int = 3
) -> DataFrame:
    """Fuzzy-match each sold product without purchases to a purchased product of the same brand.

    The match with the smallest edit distance on lowercased description and size is returned, with
    ties broken by highest spend. ``sales`` and ``purchases`` must contain only valid lines.
    """
    label = F.lower(F.concat("description", F.lit(" "), F.coalesce("size", F.lit(""))))
    products_df = materialize(
        union_by_name(
            sales.selectExpr(*PRODUCT_KEYS, "true AS sold"),
            purchases.select(*PRODUCT_KEYS, "dollars"),
        )
        .dropna(subset=["brand", "description"])
        .groupBy(PRODUCT_KEYS)
        .agg(F.bool_or("sold").alias("sold"), F.sum("dollars").alias("spend"))
        .withColumn("label", label)
    )
    unmatched_df = products_df.filter(
        "sold AND (spend IS NULL OR size IS NULL)"
    ).select(*PRODUCT_KEYS, "label")
    purchased_df = products_df.filter("spend IS NOT NULL").selectExpr(
        "brand",
        "label",
        "description AS matched_description",
        "size AS matched_size",
        "spend",
    )
    candidates_df = lookup_join(
        purchased_df, unmatched_df.select("brand").distinct(), ["brand"], "left_semi"
    )

    tie_breakers = [
        F.desc("spend"),
        F.asc("matched_description"),
        F.asc_nulls_last("matched_size"),
    ]
    best_per_label_df = top_n_per_group(
        candidates_df, ["brand", "label"], tie_breakers, 1
    ).drop("position")
    matches_df = lookup_join(
        fuzzy_match_labels(unmatched_df, candidates_df, "brand", max_edits),
        best_per_label_df.withColumnRenamed("label", "match"),
        ["brand", "match"],
    )
    best_matches_df = top_n_per_group(
        matches_df, ["brand", "label"], ["distance", *tie_breakers], 1
    )
    return lookup_join(
        unmatched_df, best_matches_df, ["brand", "label"], "inner"
    ).select(*PRODUCT_KEYS, "matched_description", "matched_size", "distance")


def vendor_identity_groups(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Group vendor numbers into businesses using connected components over shared names.

    Names are lowercased and stripped of spaces, commas and periods. Each number is linked only to
    the minimum vendor number for each of its names, avoiding all-pairs edges for common names.
    """
    vendor_dfs = [
        bronze[feed].select(F.col(vendor_col).alias("vendor_number"), "vendor_name")
        for feed, vendor_col in VENDOR_COLUMNS.items()
    ]
    normalized_name = F.nullif(
        F.translate(F.lower("vendor_name"), " ,.", ""), F.lit("")
    )
    names_df = materialize(
        union_by_name(*vendor_dfs)
        .filter(F.col("vendor_number").isNotNull())
        .distinct()
        .select("vendor_number", normalized_name.alias("name"))
        .distinct()
    )
    min_vendor_df = names_df.groupBy("name").agg(
        F.min("vendor_number").alias("first_user")
    )
    components_df = find_connected_components(
        lookup_join(names_df, min_vendor_df, ["name"], "inner").drop("name")
    )
    group_sizes_df = (
        components_df.groupBy("root")
        .count()
        .selectExpr("root AS group_id", "count + 1 AS group_size")
    )
    vendor_groups_df = (
        names_df.groupBy("vendor_number")
        .agg(F.count("name").alias("name_count"))
        .join(
            components_df.withColumnRenamed("node", "vendor_number"),
            "vendor_number",
            "left",
        )
        .selectExpr(
            "vendor_number", "name_count", "coalesce(root, vendor_number) AS group_id"
        )
    )
    return lookup_join(vendor_groups_df, group_sizes_df, ["group_id"]).fillna(
        {"group_size": 1}
    )
