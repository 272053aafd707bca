"""Purchasing analyses: invoice reconciliation, lead times, accounts payable and list prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskledger.functions.dates import TRADING_YEAR, Period
from caskledger.functions.money import to_money, sum_money, sum_or_zero
from caskledger.operators.joins import union_by_name
from caskledger.plans.gold import purchases_by_product
from caskledger.plans.silver import with_trimmed_description
from caskledger.schemas import ORDER_KEYS, PRODUCT_KEYS


def lead_time() -> Column:
    """Return the days from order to receipt of a purchase line, or null if unknown or negative."""
    days = F.datediff("receiving_date", "po_date")
    return F.when(days >= 0, days)


def list_costs(purchase_prices: DataFrame) -> DataFrame:
    """Return each product's lowest list cost and its vendor, breaking ties by lowest vendor number."""
    vendor = F.col("vendor_number")
    cheapest_offer = F.min(F.struct("purchase_price", vendor.isNull(), vendor))
    return (
        with_trimmed_description(purchase_prices)
        .dropna(subset=[*PRODUCT_KEYS, "purchase_price"])
        .groupBy(PRODUCT_KEYS)
        .agg(
            F.min("purchase_price").alias("list_cost"),
            cheapest_offer["vendor_number"].alias("list_vendor"),
        )
    )


def list_cost_variance(purchases: DataFrame, purchase_prices: DataFrame) -> DataFrame:
    """Compute the change in spend per product if its valid purchases were repriced at list cost."""
    purchase_totals = purchases_by_product(purchases).select(
        *PRODUCT_KEYS,
        F.col("units_bought").alias("units"),
        to_money("spend").alias("spend"),
    )
    cost_change = to_money(F.col("units") * F.col("list_cost") - F.col("spend"))
    with_list_cost = purchase_totals.join(
        list_costs(purchase_prices), PRODUCT_KEYS, "left"
    )
    return with_list_cost.withColumn("cost_change", cost_change)


def invoice_reconciliation(all_purchases: DataFrame, invoices: DataFrame) -> DataFrame:
    """Reconcile received lines with invoiced amounts per order, including returns and credits."""

    def select_prefixed(df: DataFrame, prefix: str) -> DataFrame:
        return df.dropna(subset=ORDER_KEYS).select(
            *ORDER_KEYS,
            F.lit(1).alias(prefix),
            F.col("quantity").alias(f"{prefix}_quantity"),
            F.col("dollars").alias(f"{prefix}_dollars"),
        )

    def build_aggregations(prefix: str) -> list[Column]:
        return [
            F.count(prefix).alias(f"{prefix}_count"),
            sum_or_zero(f"{prefix}_quantity").alias(f"{prefix}_quantity"),
            sum_money(f"{prefix}_dollars").alias(f"{prefix}_dollars"),
        ]

    status = (
        F.when(F.col("invoice_count") == 0, "no_invoice")
        .when(F.col("line_count") == 0, "no_lines")
        .when(F.col("invoice_quantity") != F.col("line_quantity"), "quantity_differs")
        .when(F.col("difference") != 0, "dollars_differ")
        .otherwise("matched")
    )
    return (
        union_by_name(
            select_prefixed(all_purchases, "line"), select_prefixed(invoices, "invoice")
        )
        .groupBy(ORDER_KEYS)
        .agg(*build_aggregations("line"), *build_aggregations("invoice"))
        .withColumn(
            "difference", to_money(F.col("invoice_dollars") - F.col("line_dollars"))
        )
        .withColumn("status", status)
    )


def vendor_lead_times(purchases: DataFrame) -> DataFrame:
    """Compute the mean, median, 90th percentile and maximum lead time per vendor over valid lines.

    Percentiles are exact, computed from a histogram with one row per lead time in days.
    """
    usable_lines = F.when(F.col("days").isNotNull(), F.col("lines"))
    vendor_window = Window.partitionBy("vendor_number")
    histogram = (
        purchases.groupBy("vendor_number", lead_time().alias("days"))
        .agg(F.count("*").alias("lines"))
        .withColumns(
            {
                "usable_so_far": F.sum(usable_lines).over(
                    vendor_window.orderBy("days")
                ),
                "usable_overall": F.sum(usable_lines).over(vendor_window),
            }
        )
    )
    orders = purchases.select(ORDER_KEYS).distinct()

    def percentile(percent: int) -> Column:
        meets_threshold = (
            F.col("usable_so_far") * 100 >= F.col("usable_overall") * percent
        )
        return F.min(F.when(meets_threshold, F.col("days")))

    return (
        union_by_name(histogram, orders)
        .groupBy("vendor_number")
        .agg(
            F.sum("lines").alias("line_count"),
            (F.sum("lines") - sum_or_zero(usable_lines)).alias("unusable_lines"),
            F.count("po_number").alias("order_count"),
            (F.sum(F.col("days") * F.col("lines")) / F.sum(usable_lines)).alias(
                "mean_days"
            ),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
            F.max("days").alias("max_days"),
        )
    )


def open_payables(invoices: DataFrame, period: Period = TRADING_YEAR) -> DataFrame:
    """Compute accounts payable aging per vendor at each month end, including freight."""

    def is_open(as_of_date: Column) -> Column:
        is_unpaid = F.col("pay_date").isNull() | (F.col("pay_date") > as_of_date)
        return (F.col("invoice_date") <= as_of_date) & is_unpaid

    amount = F.zeroifnull("dollars") + F.zeroifnull("freight")
    age_days = F.datediff("month_end", "invoice_date")
    return (
        invoices.withColumn("month_end", F.explode(period.month_ends()))
        .filter(is_open(F.col("month_end")))
        .groupBy("vendor_number", "month_end")
        .agg(
            F.count("*").alias("open_invoices"),
            sum_money(amount).alias("open_amount"),
            sum_money(F.when(age_days <= 30, amount)).alias("days_0_30"),
            sum_money(F.when(age_days.between(31, 60), amount)).alias("days_31_60"),
            sum_money(F.when(age_days > 60, amount)).alias("days_over_60"),
        )
    )
