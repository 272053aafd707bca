"""Query entry points that run each analysis on a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskledger.analytics import (
    costing,
    delisting,
    profit,
    purchasing,
    revenue,
    stock,
    summaries,
)
from caskledger.functions.dates import THIRD_QUARTER_CLOSE, TRADING_YEAR, Period
from caskledger.plans import gold
from caskledger.plans.inputs import read_purchases, read_sales
from caskledger.plans.queries import brand_pnl, drop_products
from caskledger.plans.silver import valid_purchases, valid_sales, vendors
from caskledger.sources.tables import read_table
from caskledger.storage.layer import Layer


def store_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit and loss per store."""
    return profit.store_pnl(
        *_read_sales_and_purchases(spark, data_dir),
        read_table(spark, data_dir, "beg_inventory")
    )


def vendor_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit and loss per vendor, net of freight."""
    invoices = read_table(spark, data_dir, "invoice_purchases")
    vendor_names = vendors(read_table(spark, data_dir, "purchases"))
    return profit.vendor_pnl(
        *_read_sales_and_purchases(spark, data_dir), invoices, vendor_names
    )


def monthly_brand_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute profit and loss per brand and month."""
    return profit.monthly_brand_pnl(*_read_sales_and_purchases(spark, data_dir))


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most profitable products per store."""
    return profit.top_products_per_store(*_read_sales_and_purchases(spark, data_dir))


def sold_unit_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product profit, expensing only the units sold."""
    return profit.sold_unit_margin(*_read_sales_and_purchases(spark, data_dir))


def unsold_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that were purchased but never sold."""
    return profit.unsold_purchases(*_read_sales_and_purchases(spark, data_dir))


def balanced_product_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product profit and loss that reconciles with the fact tables."""
    return profit.balanced_product_pnl(*_read_sales_and_purchases(spark, data_dir))


def stranded_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each drop candidate's closing stock and its profit with that stock credited back."""
    end_inventory = read_table(spark, data_dir, "end_inventory")
    return delisting.stranded_stock(
        drop_products(spark, data_dir), read_purchases(spark, data_dir), end_inventory
    )


def drop_list_changes(
    spark: SparkSession, data_dir: str, since: date = THIRD_QUARTER_CLOSE
) -> DataFrame:
    """Return the brands that entered, left or stayed on the drop list after load date ``since``."""
    sales, purchases = (
        read_table(spark, data_dir, name).filter(F.col("load_date") <= since)
        for name in ("retail_sales", "purchases")
    )
    prior_product_pnl = gold.product_pnl(
        valid_sales(sales), valid_purchases(purchases), vendors(purchases)
    )
    return delisting.drop_list_changes(
        gold.brand_pnl(prior_product_pnl), brand_pnl(spark, data_dir)
    )


def purchase_cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each product's unit cost."""
    return costing.purchase_cost_history(read_purchases(spark, data_dir))


def sale_cost_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sale to its product's latest cost as of the sale date."""
    return costing.sale_cost_as_of(*_read_sales_and_purchases(spark, data_dir))


def fifo_cost_of_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly FIFO cost of sales per inventory id."""
    beg_inventory = read_table(spark, data_dir, "beg_inventory")
    return costing.fifo_cost_of_sales(
        *_read_sales_and_purchases(spark, data_dir), beg_inventory
    )


def moving_average_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost of sales and closing stock per inventory id using a moving average cost."""
    return costing.moving_average_cost(*_read_sales_and_purchases(spark, data_dir))


def landed_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate invoiced freight to received items."""
    invoices = read_table(spark, data_dir, "invoice_purchases")
    return costing.landed_cost(read_purchases(spark, data_dir), invoices)


def inventory_shrinkage(
    spark: SparkSession, data_dir: str, period: Period = TRADING_YEAR
) -> DataFrame:
    """Compute shrinkage as the difference between book stock and the closing count."""
    return stock.inventory_shrinkage(
        *_read_sales_and_purchases(spark, data_dir),
        *_read_inventories(spark, data_dir),
        period
    )


def inventory_turnover(
    spark: SparkSession, data_dir: str, period: Period = TRADING_YEAR
) -> DataFrame:
    """Compute inventory turnover and days of supply per store and brand."""
    return stock.inventory_turnover(
        read_sales(spark, data_dir), *_read_inventories(spark, data_dir), period
    )


def stockout_spells(
    spark: SparkSession, data_dir: str, period: Period = TRADING_YEAR
) -> DataFrame:
    """Find periods of consecutive days with no book stock."""
    beg_inventory = read_table(spark, data_dir, "beg_inventory")
    return stock.stockout_spells(
        *_read_sales_and_purchases(spark, data_dir), beg_inventory, period
    )


def reorder_points(
    spark: SparkSession, data_dir: str, period: Period = TRADING_YEAR
) -> DataFrame:
    """Compute the safety stock and reorder point per inventory id."""
    return stock.reorder_points(*_read_sales_and_purchases(spark, data_dir), period)


def invoice_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile invoices with received lines per order."""
    return purchasing.invoice_reconciliation(
        read_table(spark, data_dir, "purchases"),
        read_table(spark, data_dir, "invoice_purchases"),
    )


def vendor_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead time statistics per vendor."""
    return purchasing.vendor_lead_times(read_purchases(spark, data_dir))


def open_payables(
    spark: SparkSession, data_dir: str, period: Period = TRADING_YEAR
) -> DataFrame:
    """Compute accounts payable aging per vendor at each month end."""
    return purchasing.open_payables(
        read_table(spark, data_dir, "invoice_purchases"), period
    )


def list_cost_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual purchase costs with the new price list."""
    prices = read_table(spark, data_dir, "purchase_prices")
    return purchasing.list_cost_variance(read_purchases(spark, data_dir), prices)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and classify them as A, B or C."""
    return revenue.product_abc_classes(read_sales(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each brand's quarter-over-quarter revenue change by driver."""
    return revenue.revenue_bridge(read_sales(spark, data_dir))


def sales_cube(
    spark: SparkSession, data_dir: str, period: Period = TRADING_YEAR
) -> DataFrame:
    """Aggregate sales by city, quarter and classification with all subtotals."""
    beg_inventory = read_table(spark, data_dir, "beg_inventory")
    return revenue.sales_cube(read_sales(spark, data_dir), beg_inventory, period)


def sales_calendar(
    spark: SparkSession, data_dir: str, period: Period = TRADING_YEAR
) -> DataFrame:
    """Join daily sales totals to the date dimension."""
    return revenue.sales_calendar(read_sales(spark, data_dir), period)


def store_daily_trend(
    spark: SparkSession, data_dir: str, period: Period = TRADING_YEAR
) -> DataFrame:
    """Build a gap-filled daily revenue series per store."""
    return revenue.store_daily_trend(read_sales(spark, data_dir), period)


def excise_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate excise tax and litres by month."""
    return revenue.excise_by_month(read_sales(spark, data_dir))


def approx_active_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per vendor and month, then estimate distinct ids sold from the sketches alone."""
    with Layer.in_scratch(spark, "summaries").publish() as draft:
        sketches = summaries.stock_sketches(read_sales(spark, data_dir))
        return summaries.estimate_active_stock(
            draft.replace("stock_sketches", sketches)
        )


def approx_sale_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of sales line value per brand."""
    return summaries.sale_quantiles(read_sales(spark, data_dir))


def heavy_brands_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brands that account for at least 1% of a store's sales lines."""
    return summaries.frequent_brands_per_store(read_sales(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a weighted random sample of 25 sales lines per store."""
    return summaries.audit_sample(read_sales(spark, data_dir))


def _read_sales_and_purchases(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_sales(spark, data_dir), read_purchases(spark, data_dir)


def _read_inventories(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name) for name in ("beg_inventory", "end_inventory")
    ]
