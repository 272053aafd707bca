"""Silver layer: a star schema with four dimension tables and three fact tables.

Cleaning is deliberately minimal. Rows are not deduplicated, since identical lines can be separate
sales. Only names are trimmed; ``size`` and ``inventory_id`` keep their source values.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskledger.functions.dates import TRADING_YEAR, Period, date_parts, month_of
from caskledger.functions.money import MONEY_TYPE, sum_money, sum_or_zero
from caskledger.operators.counting import count_distinct_by_block
from caskledger.operators.joins import join_many_to_many, union_by_name
from caskledger.operators.keys import add_sorted_surrogate_key, add_surrogate_key
from caskledger.schemas import PRODUCT_KEYS
from caskledger.session import run_concurrently
from caskledger.storage.layer import Draft, Layer, Snapshot

log = logging.getLogger(__name__)

# Table name -> (surrogate key, units, dollars) columns, with None where not applicable.
_CONTROL_COLUMNS = {
    "dim_date": (None, None, None),
    "dim_product": ("product_key", None, None),
    "dim_store": ("store_key", None, None),
    "dim_vendor": ("vendor_key", None, None),
    "fact_sales": ("sale_id", "sales_quantity", "sales_dollars"),
    "fact_purchases": ("purchase_id", "quantity", "dollars"),
    "fact_inventory": (None, "on_hand_end", None),
}

# Fact tables that support monthly partitioning -> (source date column, partition column).
FACT_PARTITION_COLUMNS = {
    "fact_sales": ("sales_date", "sales_month"),
    "fact_purchases": ("receiving_date", "receiving_month"),
}


def is_valid_line(quantity_col: str, dollars_col: str) -> Column:
    """Check that a sales or purchase line has a non-null amount and a positive quantity."""
    return F.col(dollars_col).isNotNull() & (F.col(quantity_col) > 0)


def with_trimmed_description(rows: DataFrame) -> DataFrame:
    return rows.withColumn("description", F.trim("description"))


def valid_sales(retail_sales: DataFrame) -> DataFrame:
    """Return valid sales lines, keeping all columns and trimming the description."""
    valid_df = retail_sales.filter(is_valid_line("sales_quantity", "sales_dollars"))
    return with_trimmed_description(valid_df)


def valid_purchases(purchases: DataFrame) -> DataFrame:
    """Return valid purchase lines, keeping all columns and trimming the description."""
    return with_trimmed_description(
        purchases.filter(is_valid_line("quantity", "dollars"))
    )


def vendors(rows: DataFrame, number: str = "vendor_number") -> DataFrame:
    """Return distinct (vendor number, trimmed name) pairs; a number may have several names."""
    vendor_name = F.trim("vendor_name").alias("vendor_name")
    return rows.select(F.col(number).alias("vendor_number"), vendor_name).distinct()


def stores(beg_inventory: DataFrame) -> DataFrame:
    """Return distinct (store, trimmed city) pairs; a store may have several city spellings."""
    city = F.trim("city").alias("city")
    return beg_inventory.select(F.col("store").alias("store_id"), city).distinct()


def products(purchase_prices: DataFrame) -> DataFrame:
    """Return distinct price list entries, excluding the price columns."""
    vendor_name = F.trim("vendor_name").alias("vendor_name")
    products_df = purchase_prices.select(
        *PRODUCT_KEYS, "volume", "classification", "vendor_number", vendor_name
    )
    return products_df.distinct()


def add_dimension_key(df: DataFrame, key_col: str, first: int = 1) -> DataFrame:
    return add_sorted_surrogate_key(df, key_col, first).withColumn(
        key_col, F.col(key_col).cast("int")
    )


def dim_date(spark: SparkSession, period: Period = TRADING_YEAR) -> DataFrame:
    """Build the date dimension with one row per day of the trading period."""
    dates_df = spark.tvf.explode(period.days()).toDF("date_key")
    return dates_df.withColumns(date_parts("date_key"))


def dim_product(purchase_prices: DataFrame) -> DataFrame:
    """Build the product dimension from the price list, omitting prices.

    Descriptions are not trimmed in this table.
    """
    return add_dimension_key(products(purchase_prices), "product_key")


def dim_store(beg_inventory: DataFrame) -> DataFrame:
    """Build the store dimension from the opening inventory."""
    return add_dimension_key(stores(beg_inventory), "store_key")


def dim_vendor(purchases: DataFrame) -> DataFrame:
    """Build the vendor dimension from all purchase lines, including invalid ones."""
    return add_dimension_key(vendors(purchases), "vendor_key")


def fact_sales(
    retail_sales: DataFrame, first_id: int = 1, also: Sequence[str] = ()
) -> DataFrame:
    """Return valid lines from persisted bronze sales, with consecutive surrogate keys."""
    sales_df = valid_sales(retail_sales).select(
        "inventory_id",
        F.col("store").alias("store_id"),
        *PRODUCT_KEYS,
        "sales_date",
        "sales_quantity",
        "sales_dollars",
        "sales_price",
        "excise_tax",
        "volume",
        "classification",
        "vendor_no",
        *also,
    )
    return add_surrogate_key(sales_df, "sale_id", first_id)


def fact_purchases(
    purchases: DataFrame, first_id: int = 1, also: Sequence[str] = ()
) -> DataFrame:
    """Return valid lines from persisted bronze purchases, with consecutive surrogate keys."""
    purchases_df = valid_purchases(purchases).select(
        "inventory_id",
        F.col("store").alias("store_id"),
        *PRODUCT_KEYS,
        "vendor_number",
        "po_number",
        "receiving_date",
        "purchase_price",
        "quantity",
        "dollars",
        "classification",
        *also,
    )
    return add_surrogate_key(purchases_df, "purchase_id", first_id)


def fact_inventory(beg_inventory: DataFrame, end_inventory: DataFrame) -> DataFrame:
    """Join opening to closing inventory many-to-many by ID; missing closing counts default to 0."""
    closing_df = end_inventory.select(
        "inventory_id", F.col("on_hand").alias("closing"), "end_date"
    )
    return join_many_to_many(beg_inventory, closing_df, ["inventory_id"]).select(
        "inventory_id",
        F.col("store").alias("store_id"),
        F.trim("city").alias("city"),
        "brand",
        F.trim("description").alias("description"),
        "size",
        F.col("on_hand").alias("on_hand_beg"),
        F.coalesce("closing", F.lit(0)).alias("on_hand_end"),
        "price",
        "start_date",
        "end_date",
    )


def append_by_month(
    draft: Draft, table: str, rows: DataFrame, date_col: str, month_col: str
) -> DataFrame:
    """Append rows to a table partitioned by ``month_col``, which is derived from ``date_col``.

    Null dates get their own partition. Each task writes one file per month in its input.
    Repartitioning by month first would shuffle several times the bytes written.
    """
    return draft.create_or_append(
        table, rows.withColumn(month_col, month_of(date_col)), partition_by=month_col
    )


def publish_silver(
    bronze: Mapping[str, DataFrame],
    silver: Layer,
    period: Period = TRADING_YEAR,
    only: Sequence[str] = (),
    load: str | None = None,
    by_month: bool = False,
) -> None:
    """Rebuild all seven tables, or those in ``only``, from persisted bronze and publish atomically.

    ``load`` identifies the bronze state and is recorded in the layer's ``built_from`` metadata.
    With ``by_month``, the sales and purchase fact tables are partitioned by month.
    """
    builders = {
        "fact_sales": lambda: fact_sales(bronze["retail_sales"]),
        "fact_purchases": lambda: fact_purchases(bronze["purchases"]),
        "fact_inventory": lambda: fact_inventory(
            bronze["beg_inventory"], bronze["end_inventory"]
        ),
        "dim_product": lambda: dim_product(bronze["purchase_prices"]),
        "dim_store": lambda: dim_store(bronze["beg_inventory"]),
        "dim_vendor": lambda: dim_vendor(bronze["purchases"]),
        "dim_date": lambda: dim_date(silver.spark, period),
    }

    def build_table(table: str) -> None:
        if by_month and table in FACT_PARTITION_COLUMNS:
            draft.drop(table)
            append_by_month(
                draft, table, builders[table](), *FACT_PARTITION_COLUMNS[table]
            )
        else:
            draft.replace(table, builders[table]())

    with silver.publish() as draft:
        draft.marks = {"built_from": load}
        run_concurrently(silver.spark, build_table, only or builders)
    log.info("published the star schema to %s", silver.folder.path)


def control_totals(silver: Snapshot) -> DataFrame:
    """Compute row, key, unit and dollar control totals per table to validate a refresh."""

    def compute_totals(
        table: str, key_col: str | None, units_col: str | None, dollars_col: str | None
    ) -> DataFrame:
        df = silver.read(table).withColumn("rows", F.lit(1))
        null = F.lit(None)
        if key_col:
            sum_exprs = [
                F.sum(column).alias(column)
                for column in (units_col, dollars_col)
                if column
            ]
            df = count_distinct_by_block(
                df, [], key_col, F.max(key_col).alias(key_col), *sum_exprs
            )
        return df.agg(
            F.lit(table).alias("table_name"),
            sum_or_zero("rows").alias("row_count"),
            (sum_or_zero("numbers") if key_col else null)
            .cast("long")
            .alias("distinct_keys"),
            (F.zeroifnull(F.max(key_col)) if key_col else null)
            .cast("long")
            .alias("max_key"),
            (sum_or_zero(units_col) if units_col else null).cast("long").alias("units"),
            (sum_money(dollars_col) if dollars_col else null)
            .cast(MONEY_TYPE)
            .alias("dollars"),
        )

    return union_by_name(
        *[
            compute_totals(table, *columns)
            for table, columns in _CONTROL_COLUMNS.items()
        ]
    )
