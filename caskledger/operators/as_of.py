"""As-of join of dated rows to a daily time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskledger.operators.joins import union_by_name
from caskledger.operators.skew import compute_salt_count


def as_of_join(
    df: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    date_col: str,
    series_date_col: str,
) -> DataFrame:
    """Join each row to the latest entry for its key on or before its date, or nulls if none.

    ``series`` must have at most one entry per key and date. Both inputs are unioned and sorted by
    date within each key, and the entries are forward-filled. Hot keys are salted across as many
    window partitions as needed, with the key's entries replicated to each.
    """
    num_salts = compute_salt_count(df, keys)
    entries = series.dropna(subset=[*keys, series_date_col]).select(
        *keys,
        F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt"),
        F.col(series_date_col).alias(date_col),
        F.struct(*series.drop(*keys).columns).alias("_entry"),
    )
    # Unlike a random salt, this is stable across task retries but still spreads duplicate rows.
    salted = df.withColumn(
        "_salt", F.pmod(F.hash(F.spark_partition_id(), date_col), num_salts)
    )
    fill_window = (
        Window.partitionBy(*keys, "_salt")
        .orderBy(date_col, F.isnull("_entry"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_by_name(salted, entries)
        .withColumn("_latest", F.last("_entry", ignorenulls=True).over(fill_window))
        .filter("_entry IS NULL")
        .select(*df.columns, "_latest.*")
    )
