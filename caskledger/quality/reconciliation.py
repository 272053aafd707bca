"""Reconciliation checks for dropped, unmatched and double-counted rows from bronze to gold."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskledger.functions.dates import TRADING_YEAR, Period
from caskledger.functions.money import to_money, sum_money, sum_or_zero
from caskledger.operators.joins import lookup_join, union_by_name
from caskledger.operators.skew import has_hot_group
from caskledger.plans import gold, silver
from caskledger.schemas import DAILY_FEEDS, DATE, FEED_SCHEMAS, PRODUCT_KEYS
from caskledger.storage.layer import Layer, Snapshot

# Feed name -> (quantity, dollars, date, vendor) columns for the sales and purchase fact sources.
_LINE_COLUMNS = {
    "retail_sales": ("sales_quantity", "sales_dollars", "sales_date", "vendor_no"),
    "purchases": ("quantity", "dollars", "receiving_date", "vendor_number"),
}


def quarantine_rejects(bronze: Mapping[str, DataFrame], quarantine: Layer) -> None:
    """Write lines rejected by silver to one table per feed, with all columns and a reason."""

    def get_rejected_rows(feed: str) -> DataFrame:
        quantity_col, dollars_col, _, _ = _LINE_COLUMNS[feed]
        reason = (
            F.when(F.col(dollars_col).isNull(), "null_dollars")
            .when(F.col(quantity_col).isNull(), "null_quantity")
            .when(F.col(quantity_col) == 0, "zero_quantity")
            .otherwise("negative_quantity")
        )
        is_rejected = (
            ~silver.is_valid_line(quantity_col, dollars_col)
            | F.col(quantity_col).isNull()
        )
        return bronze[feed].filter(is_rejected).withColumn("reason", reason)

    with quarantine.publish() as draft:
        draft.replace_all({feed: get_rejected_rows(feed) for feed in _LINE_COLUMNS})


def rejected_lines(quarantine: Snapshot) -> DataFrame:
    """Union the quarantined sales and purchase lines using a common schema."""
    return union_by_name(
        *[
            quarantine.read(feed).select(
                F.lit(feed).alias("source"),
                "reason",
                "inventory_id",
                "store",
                "brand",
                F.col(date_col).alias("event_date"),
                F.col(quantity_col).alias("quantity"),
                F.col(dollars_col).alias("dollars"),
                "load_date",
            )
            for feed, (quantity_col, dollars_col, date_col, _) in _LINE_COLUMNS.items()
        ]
    )


def layer_reconciliation(retail_sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Reconcile each brand's revenue and cost across bronze, silver and gold.

    Silver filters out invalid lines. Gold excludes purchases with no matching sale, and its vendor
    join fans out to one product row per vendor name.
    """

    def sum_by_brand(df: DataFrame, feed: str, measure: str) -> DataFrame:
        quantity_col, dollars_col, _, _ = _LINE_COLUMNS[feed]
        valid_dollars = F.when(
            silver.is_valid_line(quantity_col, dollars_col), F.col(dollars_col)
        )
        return df.groupBy("brand", F.lit(measure).alias("measure")).agg(
            F.sum(dollars_col).alias("bronze"), F.sum(valid_dollars).alias("silver")
        )

    products_df = _gold_products(retail_sales, purchases).withColumnRenamed(
        "spend", "cogs"
    )
    amounts_df = union_by_name(
        sum_by_brand(retail_sales, "retail_sales", "revenue"),
        sum_by_brand(purchases, "purchases", "cogs"),
        products_df.unpivot(
            ["brand", "pnl_rows"], ["revenue", "cogs"], "measure", "matched"
        ).filter(F.col("matched").isNotNull()),
    )
    gold_total = sum_or_zero(to_money("matched") * F.col("pnl_rows"))
    return amounts_df.groupBy("measure", "brand").agg(
        sum_money("bronze").alias("bronze_total"),
        to_money(sum_or_zero("bronze") - sum_or_zero("silver")).alias("filtered_out"),
        sum_money("silver").alias("silver_total"),
        to_money(sum_or_zero("silver") - sum_or_zero("matched")).alias("left_out"),
        to_money(gold_total - sum_or_zero("matched")).alias("counted_again"),
        to_money(gold_total).alias("gold_total"),
    )


def pnl_distortions(retail_sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return one row per sold product and data quality issue affecting its profit in gold."""
    taxed_lines = F.col("taxed_lines")
    checks = {
        "null_key": F.isnull("brand") | F.isnull("description") | F.isnull("size"),
        "no_purchases": F.isnull("spend"),
        "no_tax": taxed_lines == 0,
        "partial_tax": (taxed_lines > 0) & (taxed_lines < F.col("sales_lines")),
        "unknown_vendor": F.col("unknown_vendor"),
        "several_vendor_names": F.col("pnl_rows") > 1,
    }
    issues = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )
    return _gold_products(retail_sales, purchases).select(
        *PRODUCT_KEYS,
        F.explode(issues).alias("issue"),
        "pnl_rows",
        to_money("revenue").alias("total_revenue"),
    )


def find_orphan_keys(
    bronze: Mapping[str, DataFrame], period: Period = TRADING_YEAR
) -> DataFrame:
    """Find store, brand, vendor and date keys in fact rows with no matching dimension row.

    Each fact source is scanned once and aggregated to distinct keys before the anti join.
    """

    def unpivot_keys(
        df: DataFrame, *id_cols: str, **dimension_keys: Column
    ) -> DataFrame:
        keyed_df = df.withColumns(dimension_keys)
        return keyed_df.unpivot(list(id_cols), list(dimension_keys), "dimension", "key")

    def aggregate_keys(fact_table: str, feed: str) -> DataFrame:
        quantity_col, dollars_col, date_col, vendor_col = _LINE_COLUMNS[feed]
        fact_keys_df = unpivot_keys(
            bronze[feed].filter(silver.is_valid_line(quantity_col, dollars_col)),
            dollars_col,
            dim_store=F.col("store"),
            dim_product=F.col("brand"),
            dim_vendor=F.col(vendor_col),
            dim_date=F.unix_date(date_col),
        )
        return (
            fact_keys_df.groupBy("dimension", "key")
            .agg(
                F.count("*").alias("row_count"), sum_money(dollars_col).alias("dollars")
            )
            .withColumn("fact_table", F.lit(fact_table))
        )

    calendar_df = silver.dim_date(bronze["purchases"].sparkSession, period)
    dimension_keys_df = union_by_name(
        unpivot_keys(bronze["beg_inventory"], dim_store=F.col("store")),
        unpivot_keys(bronze["purchase_prices"], dim_product=F.col("brand")),
        unpivot_keys(bronze["purchases"], dim_vendor=F.col("vendor_number")),
        unpivot_keys(calendar_df, dim_date=F.unix_date("date_key")),
    )
    key = F.col("key")
    date_string = F.date_from_unix_date(key.cast("int")).cast("string")
    key_value = F.when(F.col("dimension") == "dim_date", date_string).otherwise(
        key.cast("string")
    )
    return (
        union_by_name(
            aggregate_keys("fact_sales", "retail_sales"),
            aggregate_keys("fact_purchases", "purchases"),
        )
        .join(dimension_keys_df.distinct(), ["dimension", "key"], "left_anti")
        .select(
            "fact_table",
            "dimension",
            key_value.alias("key_value"),
            "row_count",
            "dollars",
        )
    )


def resent_rows(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Count new rows, within-load duplicates and resent rows for each feed and load."""

    def count_duplicates(feed: str) -> DataFrame:
        df = bronze[feed]
        data_cols = FEED_SCHEMAS[feed].names
        dollars_col = "sales_dollars" if feed == "retail_sales" else "dollars"
        date_cols = [
            field.name for field in FEED_SCHEMAS[feed] if field.dataType == DATE
        ]
        # Pre-aggregating duplicates per load adds a shuffle, so only do it for skewed data.
        if has_hot_group(df, [dollars_col, *date_cols]):
            df = df.groupBy(*data_cols, "load_date").count()
        else:
            df = df.withColumn("count", F.lit(1))
        # Put the hash first so the sort can avoid comparing entire rows.
        row_window = Window.partitionBy(F.xxhash64(*data_cols), *data_cols).orderBy(
            "load_date"
        )
        running_window = row_window.rowsBetween(Window.unboundedPreceding, 0)
        is_resent = F.col("load_date") > F.col("first_load")
        row_count = F.col("count")
        return (
            df.withColumns(
                {
                    "is_new": F.row_number().over(running_window) == 1,
                    "first_load": F.first("load_date").over(running_window),
                }
            )
            .groupBy(F.lit(feed).alias("source"), "load_date")
            .agg(
                F.sum(row_count).alias("row_count"),
                F.count_if("is_new").alias("new_rows"),
                (
                    sum_or_zero(F.when(~is_resent, row_count)) - F.count_if("is_new")
                ).alias("same_load_copies"),
                sum_or_zero(F.when(is_resent, row_count)).alias("resent_rows"),
                sum_money(F.when(is_resent, row_count * F.col(dollars_col))).alias(
                    "resent_dollars"
                ),
            )
        )

    return union_by_name(*map(count_duplicates, DAILY_FEEDS))


def _gold_products(retail_sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return one row per sold product with its gold row count and an unknown-vendor flag."""
    products_df = gold.match_purchases(
        gold.sales_by_product(silver.valid_sales(retail_sales)),
        gold.purchases_by_product(silver.valid_purchases(purchases)),
    )
    is_unknown_vendor = F.coalesce(
        F.col("vendor_name") == gold.UNKNOWN_VENDOR, F.lit(True)
    )
    vendor_stats_df = (
        silver.vendors(purchases)
        .groupBy("vendor_number")
        .agg(
            F.count("*").alias("pnl_rows"),
            F.bool_or(is_unknown_vendor).alias("unknown_vendor"),
        )
    )
    joined_df = lookup_join(products_df, vendor_stats_df, ["vendor_number"])
    return joined_df.fillna({"pnl_rows": 1, "unknown_vendor": True})
