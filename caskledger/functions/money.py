"""Exact decimal arithmetic. Every result is rounded once, half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY_TYPE = DecimalType(18, 2)
TAX_TYPE = DecimalType(18, 4)
HIGH_PRECISION_TYPE = DecimalType(38, 4)


def to_money(amount: Column | str) -> Column:
    """Round an amount to cents."""
    return (F.col(amount) if isinstance(amount, str) else amount).cast(MONEY_TYPE)


def sum_or_zero(values: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(values), F.lit(0))


def sum_money(amounts: Column | str) -> Column:
    return sum_or_zero(amounts).cast(MONEY_TYPE)


def sum_tax(amounts: Column | str) -> Column:
    return sum_or_zero(amounts).cast(TAX_TYPE)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact quotient, truncated toward zero."""
    return F.call_function("div", dividend, divisor)


def divide_to_cents(dividend: Column, divisor: Column) -> Column:
    """Return the exact quotient rounded to two decimals, or null if the divisor is 0.

    Spark's ``/`` and ``avg`` keep as few as six decimals, which causes double rounding: 42.7849996
    becomes 42.785000 and then 42.79. Truncating the quotient to three decimals never crosses a
    half-cent boundary.
    """
    thousandths = F.when(divisor != 0, integer_divide(dividend * 1000, divisor))
    return to_money(thousandths * F.lit(Decimal("0.001")))


def margin_pct(profit: Column, revenue: Column) -> Column:
    """Return profit as a percentage of revenue, or 0 if revenue is not positive."""
    return to_money(
        F.when(revenue > 0, divide_to_cents(profit * 100, revenue)).otherwise(0)
    )
