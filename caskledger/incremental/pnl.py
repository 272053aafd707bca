"""Incrementally update product and brand profit and loss (P&L) from new lines only.

Unrounded product totals are stored alongside the results, so earlier lines are never reread and
rounding errors do not accumulate. Totals and results are partitioned by brand hash bucket. An
update rewrites only the buckets with new lines or with a product whose vendor has a new name. The
shuffle that merges the totals also co-locates each bucket, so product P&L needs no further shuffle
of the totals.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskledger.incremental.loads import apply_load_once, merge_totals
from caskledger.operators.joins import union_by_name
from caskledger.plans import gold, silver
from caskledger.schemas import PRODUCT_KEYS
from caskledger.storage.layer import Draft, Layer
from caskledger.storage.scratch import materialize_with_metrics

# The bucket count is read on a layer's first write and is fixed for that layer afterwards.
BUCKETS_CONFIG_KEY = "spark.caskledger.brandBuckets"
DEFAULT_BUCKETS = 16
TOTALS_TABLE = "product_totals"

_BUCKET_COLUMN = "brand_bucket"
_VENDORS = "vendors"
_MAX_COLUMNS = ("sales_vendor", "purchase_vendor", "last_received")
_SALES_COLUMNS = (
    "sales_quantity",
    "sales_dollars",
    "sales_price",
    "excise_tax",
    "vendor_no",
)
_PURCHASE_COLUMNS = (
    "quantity",
    "dollars",
    "purchase_price",
    "vendor_number",
    "receiving_date",
)


def apply_load(
    layer: Layer, load: str, retail_sales: DataFrame, purchases: DataFrame
) -> bool:
    """Merge one load of bronze rows into the layer's P&L, unless it was already applied."""
    lines = prepare_bronze_lines(retail_sales, purchases)
    return apply_load_once(layer, load, lambda draft: merge_lines(draft, lines))


def prepare_bronze_lines(retail_sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Union bronze sales and purchases into the ``merge_lines`` schema, scanning each only once.

    Invalid purchase lines have their amounts set to null but keep their ``vendor``.
    """
    is_valid = silver.is_valid_line("quantity", "dollars")
    vendor = F.struct(
        "vendor_number", F.trim("vendor_name").alias("vendor_name")
    ).alias("vendor")
    purchase_columns = (
        F.when(is_valid, F.col(name)).alias(name) for name in _PURCHASE_COLUMNS
    )
    return union_by_name(
        silver.valid_sales(retail_sales).select(*PRODUCT_KEYS, *_SALES_COLUMNS),
        silver.with_trimmed_description(purchases).select(
            *PRODUCT_KEYS, *purchase_columns, vendor
        ),
    )


def prepare_silver_lines(
    sales: DataFrame, purchases: DataFrame, vendors: DataFrame
) -> DataFrame:
    """Union the two fact tables and the vendor dimension into the ``merge_lines`` schema."""
    return union_by_name(
        sales.select(*PRODUCT_KEYS, *_SALES_COLUMNS),
        purchases.select(*PRODUCT_KEYS, *_PURCHASE_COLUMNS),
        vendors.select(F.struct("vendor_number", "vendor_name").alias("vendor")),
    )


def merge_lines(draft: Draft, lines: DataFrame) -> None:
    """Update the draft's ``product_pnl`` and ``brand_pnl`` in a single scan of ``lines``."""
    configured_buckets = int(
        draft.layer.spark.conf.get(BUCKETS_CONFIG_KEY, str(DEFAULT_BUCKETS))
    )
    num_buckets = draft.marks.setdefault("brand_buckets", configured_buckets)
    aggregates = gold.sales_aggregates() | gold.purchase_aggregates()
    incoming = gold.aggregate_by(lines, [*PRODUCT_KEYS, "vendor"], aggregates)
    has_transactions = F.expr("sales_lines > 0 OR spend IS NOT NULL")
    bucket = F.pmod(F.hash("brand"), F.lit(num_buckets))
    incoming = incoming.withColumn(_BUCKET_COLUMN, F.when(has_transactions, bucket))
    incoming, metrics = materialize_with_metrics(
        incoming, at=F.collect_set(_BUCKET_COLUMN)
    )

    new_vendors = incoming.dropna(subset="vendor").select("vendor.*").distinct()
    affected_buckets = set(metrics["at"])
    if _VENDORS in draft.tables:
        new_vendors = new_vendors.subtract(draft.read(_VENDORS))
    new_vendors = draft.create_or_append(_VENDORS, new_vendors)
    deltas = incoming.filter(has_transactions).drop("vendor")
    existing = (
        draft.read(TOTALS_TABLE) if TOTALS_TABLE in draft.tables else deltas.limit(0)
    )
    keys = [_BUCKET_COLUMN, *PRODUCT_KEYS]
    merged = merge_totals(
        _filter_by_buckets(existing, affected_buckets),
        deltas,
        keys,
        _MAX_COLUMNS,
        in_ranges=True,
    )
    _replace_buckets(draft, TOTALS_TABLE, merged)
    affected_buckets |= _get_vendor_buckets(
        new_vendors,
        _filter_by_buckets(existing, set(range(num_buckets)) - affected_buckets),
    )

    sold_totals = _filter_by_buckets(draft.read(TOTALS_TABLE), affected_buckets).filter(
        "sales_lines > 0"
    )
    product_pnl = gold.pnl_from_totals(
        sold_totals, bought=None, vendors=draft.read(_VENDORS)
    )
    product_pnl = _publish_buckets(
        draft, "product_pnl", product_pnl.withColumn(_BUCKET_COLUMN, bucket)
    )
    brand_pnl = gold.brand_pnl(
        _filter_by_buckets(product_pnl, affected_buckets)
    ).withColumn(_BUCKET_COLUMN, bucket)
    _publish_buckets(draft, "brand_pnl", brand_pnl.hint("rebalance", _BUCKET_COLUMN))


def _filter_by_buckets(df: DataFrame, buckets: set[int]) -> DataFrame:
    return df.filter(F.col(_BUCKET_COLUMN).isin(sorted(buckets)))


def _get_vendor_buckets(vendors: DataFrame, totals: DataFrame) -> set[int]:
    vendor_number = F.explode(F.array("purchase_vendor", "sales_vendor")).alias(
        "vendor_number"
    )
    matched = (
        totals.select(_BUCKET_COLUMN, vendor_number)
        .distinct()
        .join(vendors, "vendor_number", "semi")
    )
    return {bucket for (bucket,) in matched.select(_BUCKET_COLUMN).distinct().collect()}


def _replace_buckets(draft: Draft, table: str, df: DataFrame) -> None:
    if table in draft.tables:
        draft.replace_partitions(table, df)
    else:
        draft.replace(table, df, partition_by=_BUCKET_COLUMN)


def _publish_buckets(draft: Draft, view_name: str, df: DataFrame) -> DataFrame:
    """Overwrite the buckets present in ``df``, define the view, and return the full table."""
    table = f"{view_name}_buckets"
    _replace_buckets(draft, table, df)
    draft.define_view(
        view_name, table, f"SELECT * EXCEPT ({_BUCKET_COLUMN}) FROM {{source}}"
    )
    return draft.read(table)
