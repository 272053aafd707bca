"""Predict which products will end the year at a loss, using partial-year data."""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskledger.functions.money import to_money, sum_or_zero
from caskledger.operators.joins import union_by_name
from caskledger.schemas import PRODUCT_KEYS
from caskledger.session import run_concurrently
from caskledger.storage.scratch import materialize

REGULARIZATION = 0.01


def loss_early_warning(
    sales: DataFrame, purchases: DataFrame, cutoff_date: date, num_folds: int = 4
) -> DataFrame:
    """Predict each product's loss probability from its valid line items before ``cutoff_date``.

    Predictions are out-of-fold: brands are hashed into folds, and each fold is scored by a logistic
    regression trained on the others, so no product is scored by a model trained on its own brand.
    """
    products = materialize(
        _build_features(sales, purchases, cutoff_date).withColumn(
            "fold", F.pmod(F.xxhash64("brand"), F.lit(num_folds))
        )
    )
    # Safe to collect: at most two rows per fold.
    label_counts = products.groupBy("fold", "made_loss").count().collect()

    def score_fold(fold: int) -> Column:
        train_counts = [row for row in label_counts if row.fold != fold]
        num_positive = sum(row["count"] for row in train_counts if row.made_loss)
        num_negative = sum(row["count"] for row in train_counts if not row.made_loss)
        if num_positive and num_negative:
            score = _fit_log_odds(products.filter(F.col("fold") != fold))
        else:
            score = F.lit(math.log((num_positive + 1) / (num_negative + 1)))
        return F.when(F.col("fold") == fold, score)

    log_odds = F.coalesce(
        *run_concurrently(sales.sparkSession, score_fold, range(num_folds))
    )
    probability = 1 / (1 + F.exp(-log_odds))
    return products.select(
        *PRODUCT_KEYS, "made_loss", probability.alias("loss_probability")
    )


def _fit_log_odds(train_df: DataFrame) -> Column:
    examples = train_df.select(
        F.col("made_loss").cast("double").alias("label"),
        array_to_vector("signs").alias("features"),
    )
    model = LogisticRegression(regParam=REGULARIZATION, tol=1e-4).fit(examples)
    terms = (
        F.col("signs")[index] * float(w) for index, w in enumerate(model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))


def _build_features(
    sales: DataFrame, purchases: DataFrame, cutoff_date: date
) -> DataFrame:
    """Build each product's full-year ``made_loss`` label and pre-cutoff features (``signs``)."""
    line_items = union_by_name(
        sales.withColumnRenamed("sales_date", "day"),
        purchases.withColumnRenamed("receiving_date", "day"),
    )

    def sum_to_cutoff(column: str) -> Column:
        amount = sum_or_zero(F.when(F.col("day") < cutoff_date, F.col(column)))
        return F.greatest(amount.cast("double"), F.lit(0.0))

    def relative_difference(outflow: Column, inflow: Column) -> Column:
        """Scale the difference from -1 (inflow only) to 1 (outflow only) to avoid outliers."""
        return F.zeroifnull(F.try_divide(outflow - inflow, outflow + inflow))

    revenue = sum_to_cutoff("sales_dollars")
    cost = sum_to_cutoff("dollars") + sum_to_cutoff("excise_tax")
    units_sold = sum_to_cutoff("sales_quantity")
    units_purchased = sum_to_cutoff("quantity")
    unit_cost = F.try_divide(sum_to_cutoff("dollars"), units_purchased) + F.try_divide(
        sum_to_cutoff("excise_tax"), units_sold
    )
    features = F.array(
        relative_difference(cost, revenue),
        relative_difference(units_purchased, units_sold),
        relative_difference(unit_cost, F.try_divide(revenue, units_sold)),
        F.log1p(units_sold),
        # Interaction term: the early margin predicts the full year better at higher sales volumes.
        relative_difference(cost, revenue) * F.log1p(units_sold),
    )
    profit = to_money(
        F.sum("sales_dollars") - sum_or_zero("dollars") - F.sum("excise_tax")
    )
    return (
        line_items.dropna(subset=PRODUCT_KEYS)
        .groupBy(PRODUCT_KEYS)
        .agg(
            (profit < 0).alias("made_loss"),
            features.alias("signs"),
            units_sold.alias("sold_early"),
        )
        .filter("made_loss IS NOT NULL AND sold_early > 0")
    )
