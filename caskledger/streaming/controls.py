"""Streaming line-level controls: receipt-to-invoice matching and below-cost sale alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caskledger.analytics.purchasing import list_costs
from caskledger.functions.dates import month_of
from caskledger.functions.money import HIGH_PRECISION_TYPE
from caskledger.operators.joins import join_many_to_many, union_by_name
from caskledger.plans.silver import append_by_month, valid_purchases, valid_sales
from caskledger.schemas import ORDER_KEYS, PRODUCT_KEYS
from caskledger.session import run_concurrently
from caskledger.storage.layer import Draft, Layer
from caskledger.storage.scratch import materialize
from caskledger.streaming.runtime import start_publishing

# How many days an invoice may be dated before (early) or after (late) a matching receipt.
INVOICE_DAYS_EARLY = 10
INVOICE_DAYS_LATE = 30

_DATE_COLUMNS = {"receipts": "receiving_date", "invoices": "invoice_date"}
_MONTH = "month"


def match_receipts_to_invoices(
    purchases: DataFrame,
    invoice_purchases: DataFrame,
    layer: Layer,
    every: str | None = None,
) -> StreamingQuery:
    """Join receipt lines to invoices by order and date range, appending the pairs to ``matches``.

    Either side may arrive arbitrarily late. A stream-stream join would need unbounded state and
    would send a large order to a single task. Instead, both sides are stored in the ``receipts``
    and ``invoices`` tables, partitioned by month. Each micro-batch reads only the partitions that
    can match its dates, and orders with many invoices are split to mitigate skew.
    """
    receipts = (
        valid_purchases(purchases)
        .dropna(subset=[*ORDER_KEYS, "receiving_date"])
        .select(
            *ORDER_KEYS,
            "inventory_id",
            "receiving_date",
            F.col("dollars").alias("line_dollars"),
        )
    )
    invoices = invoice_purchases.dropna(subset=[*ORDER_KEYS, "invoice_date"]).select(
        *ORDER_KEYS, "invoice_date", F.col("dollars").alias("invoice_dollars")
    )

    def match_batch(draft: Draft, batch: DataFrame) -> None:
        existing_receipts = (
            draft.read("receipts") if "receipts" in draft.tables else None
        )
        incoming = {
            "receipts": batch.filter("receiving_date IS NOT NULL").select(
                receipts.columns
            ),
            "invoices": batch.filter("invoice_date IS NOT NULL").select(
                invoices.columns
            ),
        }
        new_receipts, new_invoices = run_concurrently(
            layer.spark,
            lambda name: append_by_month(
                draft, name, incoming[name], _DATE_COLUMNS[name], _MONTH
            ),
            incoming,
        )
        invoice_filter = _month_partition_filter(
            new_receipts, "receiving_date", INVOICE_DAYS_EARLY, INVOICE_DAYS_LATE
        )
        matches = _match_receipts_to_invoices(
            new_receipts, draft.read("invoices").filter(invoice_filter)
        )
        if existing_receipts is not None:
            receipt_filter = _month_partition_filter(
                new_invoices, "invoice_date", INVOICE_DAYS_LATE, INVOICE_DAYS_EARLY
            )
            matches = union_by_name(
                matches,
                _match_receipts_to_invoices(
                    existing_receipts.filter(receipt_filter), new_invoices
                ),
            )
        draft.create_or_append("matches", matches)

    return start_publishing(
        union_by_name(receipts, invoices), layer, match_batch, every
    )


def alert_below_cost(
    retail_sales: DataFrame,
    purchase_prices: DataFrame,
    layer: Layer,
    every: str | None = None,
) -> StreamingQuery:
    """Append to ``alerts`` each sale whose revenue net of excise tax is below its total list cost.

    The price list is reduced to one cost per product at startup rather than in every micro-batch.
    """
    costs = materialize(list_costs(purchase_prices).select(*PRODUCT_KEYS, "list_cost"))
    total_cost = F.col("sales_quantity") * F.col("list_cost") + F.zeroifnull(
        "excise_tax"
    )
    alerts = (
        valid_sales(retail_sales)
        .join(costs, PRODUCT_KEYS)
        .select(
            "store",
            *PRODUCT_KEYS,
            "sales_date",
            "sales_quantity",
            "sales_dollars",
            "list_cost",
            (total_cost - F.col("sales_dollars"))
            .cast(HIGH_PRECISION_TYPE)
            .alias("shortfall"),
        )
        .filter("shortfall > 0")
    )
    return start_publishing(
        alerts,
        layer,
        lambda draft, batch: draft.create_or_append("alerts", batch),
        every,
    )


def _match_receipts_to_invoices(receipts: DataFrame, invoices: DataFrame) -> DataFrame:
    lag_days = F.datediff("invoice_date", "receiving_date")
    in_range = lag_days.between(-INVOICE_DAYS_EARLY, INVOICE_DAYS_LATE)
    return join_many_to_many(
        receipts.drop(_MONTH), invoices.drop(_MONTH), ORDER_KEYS, "inner"
    ).filter(in_range)


def _month_partition_filter(
    df: DataFrame, date_col: str, days_before: int, days_after: int
) -> Column:
    """Build a partition filter for the months overlapping the range around each date in ``df``."""
    date_range = F.sequence(
        F.date_sub(date_col, days_before), F.date_add(date_col, days_after)
    )
    dates = df.select(date_col).distinct().select(F.explode(date_range).alias(date_col))
    # Collect one row per month, as strings because Spark's date range is wider than Python's.
    months = dates.select(month_of(date_col).cast("string")).distinct().collect()
    return F.col(_MONTH).cast("string").isin([month for (month,) in months])
