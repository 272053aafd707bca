"""Estimate the expected freight charge for each invoice."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskledger.operators.joins import lookup_join
from caskledger.schemas import ORDER_KEYS
from caskledger.storage.scratch import materialize

# The surcharge fit excludes rates more than this factor above or below the vendor's median.
OUTLIER_FACTOR = 2


def expected_freight(invoices: DataFrame, cutoff_date: date) -> DataFrame:
    """Predict freight for invoices dated on or after ``cutoff_date``, using earlier invoices.

    Freight is modelled as a per-vendor rate on a base of dollars plus a per-unit surcharge. Rates
    are medians, so past overcharges do not inflate them. Vendors with no history fall back to the
    median rate across vendors.
    """
    valid_invoices = invoices.filter("dollars > 0 AND quantity > 0")
    history = valid_invoices.filter(
        (F.col("invoice_date") < cutoff_date) & F.col("freight").isNotNull()
    )
    base = F.col("dollars").cast("double") + _unit_surcharge(history) * F.col(
        "quantity"
    )
    rates = materialize(_vendor_rates(history, base))
    median_rate = rates.agg(F.percentile_approx("rate", 0.5)).scalar()
    rate = F.greatest(F.coalesce(F.col("rate"), median_rate), F.lit(0.0))
    new_invoices = valid_invoices.filter(F.col("invoice_date") >= cutoff_date)
    return lookup_join(new_invoices, rates, ["vendor_number"]).select(
        *ORDER_KEYS,
        "invoice_date",
        "quantity",
        "dollars",
        "freight",
        F.round(rate * base, 2).alias("expected_freight"),
    )


def _vendor_rates(history: DataFrame, base: Column) -> DataFrame:
    rate = F.percentile_approx(F.col("freight") / base, 0.5)
    return history.groupBy("vendor_number").agg(rate.alias("rate"))


def _unit_surcharge(history: DataFrame) -> float:
    """Estimate, across vendors, the dollars of goods that add as much freight as one extra unit."""
    dollars = F.col("dollars").cast("double")
    rate_ratio = F.try_divide("freight", dollars * F.col("rate"))
    units_per_dollar = F.col("quantity") / dollars
    per_unit, per_dollar = (
        lookup_join(
            history, _vendor_rates(history, dollars), ["vendor_number"], "inner"
        )
        .filter(rate_ratio.between(1 / OUTLIER_FACTOR, OUTLIER_FACTOR))
        .agg(
            F.regr_slope(rate_ratio, units_per_dollar),
            F.regr_intercept(rate_ratio, units_per_dollar),
        )
        .first()
    )
    if per_unit is None or per_unit <= 0:
        return 0.0
    # A purely per-unit tariff has a zero intercept, so clamp it to keep the ratio finite.
    return per_unit / max(per_dollar, 1e-3)
