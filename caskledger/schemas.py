"""Schemas for the six source feeds and their raw CSV lines."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
ID = LongType()
INT = IntegerType()
DATE = DateType()
AMOUNT = DecimalType(12, 2)
FINE_AMOUNT = DecimalType(12, 4)

PRODUCT_KEYS = ["brand", "description", "size"]
ORDER_KEYS = ["vendor_number", "po_number"]


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def _inventory_schema(date_col: str) -> StructType:
    return _build_schema(
        inventory_id=TEXT,
        store=ID,
        city=TEXT,
        brand=ID,
        description=TEXT,
        size=TEXT,
        on_hand=INT,
        price=AMOUNT,
    ).add(date_col, DATE)


# Schema of each feed's CSV file and bronze table, in load order. All columns are nullable.
FEED_SCHEMAS = {
    "retail_sales": _build_schema(
        inventory_id=TEXT,
        store=ID,
        brand=ID,
        description=TEXT,
        size=TEXT,
        sales_quantity=INT,
        sales_dollars=AMOUNT,
        sales_price=AMOUNT,
        sales_date=DATE,
        volume=INT,
        classification=INT,
        excise_tax=FINE_AMOUNT,
        vendor_no=ID,
        vendor_name=TEXT,
    ),
    "beg_inventory": _inventory_schema("start_date"),
    "end_inventory": _inventory_schema("end_date"),
    "purchases": _build_schema(
        inventory_id=TEXT,
        store=ID,
        brand=ID,
        description=TEXT,
        size=TEXT,
        vendor_number=ID,
        vendor_name=TEXT,
        po_number=ID,
        po_date=DATE,
        receiving_date=DATE,
        invoice_date=DATE,
        pay_date=DATE,
        purchase_price=FINE_AMOUNT,
        quantity=INT,
        dollars=AMOUNT,
        classification=INT,
    ),
    "invoice_purchases": _build_schema(
        vendor_number=ID,
        vendor_name=TEXT,
        invoice_date=DATE,
        po_number=ID,
        po_date=DATE,
        pay_date=DATE,
        quantity=INT,
        dollars=AMOUNT,
        freight=AMOUNT,
        approval=TEXT,
    ),
    "purchase_prices": _build_schema(
        brand=ID,
        description=TEXT,
        price=AMOUNT,
        size=TEXT,
        volume=TEXT,
        classification=INT,
        purchase_price=FINE_AMOUNT,
        vendor_number=ID,
        vendor_name=TEXT,
    ),
}

# Feeds that are loaded daily; their typed tables have a trailing load_date column.
DAILY_FEEDS = ("retail_sales", "purchases", "invoice_purchases")

# Feed name -> vendor number column, for feeds that contain vendor data.
VENDOR_COLUMNS = {
    "purchases": "vendor_number",
    "invoice_purchases": "vendor_number",
    "purchase_prices": "vendor_number",
    "retail_sales": "vendor_no",
}

CSV_LINES_SCHEMA = _build_schema(delivery_id=ID, feed=TEXT, line_no=ID, line_text=TEXT)


def table_schema(name: str) -> StructType:
    """Return the schema of a typed source table or of ``csv_lines``."""
    if name == "csv_lines":
        return CSV_LINES_SCHEMA
    audit_fields = [StructField("load_date", DATE)] if name in DAILY_FEEDS else []
    return StructType([*FEED_SCHEMAS[name].fields, *audit_fields])
