"""Synthetic source tables with many nulls, ties, duplicates, hot keys and boundary values."""

import csv
import io
import random
from datetime import date, timedelta

from caskledger.schemas import FEED_SCHEMAS, table_schema
from tests.support import file_lines

_DAYS = [date(2016, 1, 1) + timedelta(days) for days in range(-21, 390, 10)]
_DAYS += [date(2016, 1, 1), date(2016, 2, 29), date(2016, 9, 30), date(2016, 12, 31)]
_DAYS += [date(1999, 12, 31), date(2031, 1, 1)]
_AMOUNTS = ["0", "-4.99", "0.01", "3.33", "10", "10", "19.99", "20", "47.5", "612.05"]
_FINE_AMOUNTS = ["0", "-0.005", "0.005", "0.3333", "6", "6", "7.125", "41.9999"]
_QUANTITIES = [-2, 0, 1, 1, 2, 3, 7, 24, 120]
_VENDORS = [7, 7, 7, 7, 8, 9, -3, 2**40]

# Values are sampled uniformly, so order does not affect probability. Repeat a value to weight it.
_CHOICES = {
    "inventory_id": ["hot"] * 14
    + ["", "hot ", "Ä", "😀", "～"]
    + [f"id{n}" for n in range(20)],
    "store": [1, 1, 1, 2, 3, 4, 5, -6, 2**33],
    "city": ["Alder", " Alder ", "alder", "Ümeå", "Birch\t", ""],
    "brand": [1, 1, 1, 2, 3, 0, -4, 2**62],
    "description": [
        "Gin",
        "Gin",
        " Gin ",
        "GIN",
        "Gin\t",
        "Gin ",
        'Rum, "dark"',
        "梅酒",
        "",
    ],
    "size": ["1L", "1L", "1L ", "750mL"],
    "classification": [1, 2],
    "vendor_no": [*_VENDORS, 11, 2**41],
    "vendor_number": _VENDORS,
    "po_number": [70, 70, 70, 71, 72, 2**35],
    "sales_quantity": _QUANTITIES,
    "quantity": _QUANTITIES,
    "on_hand": _QUANTITIES,
    "excise_tax": _FINE_AMOUNTS,
    "purchase_price": _FINE_AMOUNTS,
    "freight": [*_AMOUNTS, "-700.01"],
    "approval": ["none", "Desk A"],
}
_BY_TYPE = {
    "date": _DAYS,
    "decimal": _AMOUNTS,
    "integer": [50, 1000],
    "string": ["750", "?"],
}
_VENDOR_NAMES = {
    7: ["Acme", "Acme  ", "ACME, INC."],
    8: ["acme inc", "Éclair", "UNKNOWN"],
    9: ["ÉCLAIR"],
    -3: [" ., ", "Zed", "abc"],
}
_ROWS = {"retail_sales": 2500, "purchases": 500, "invoice_purchases": 60}


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all seven source tables."""
    rng = random.Random(seed)
    tables = {
        feed: _generate_feed_rows(rng, feed, _ROWS.get(feed, 50))
        for feed in FEED_SCHEMAS
    }
    tables["csv_lines"] = [
        line
        for delivery_id in (1, 2, 2**40)
        for feed in FEED_SCHEMAS
        for line in file_lines(delivery_id, feed, *_generate_csv_lines(rng, feed))
    ]
    # Deliberately malformed deliveries.
    tables["csv_lines"] += file_lines(2, "note", '"broken,header', "x")
    malformed_lines = ["1,two", '"1', "1,2,3"]
    tables["csv_lines"] += file_lines(
        3, "purchases", "Brand,Dollars", "1,2", *malformed_lines
    )
    tables["csv_lines"] += file_lines(3, "retail_sales", " ", "")
    tables["csv_lines"] += file_lines(3, "beg_inventory", "Brand,brand", "1,1")
    rng.shuffle(tables["csv_lines"])
    return tables


def _generate_feed_rows(rng: random.Random, feed: str, num_rows: int) -> list[dict]:
    def generate_value(field, row: dict):
        if field.name != "load_date" and rng.random() < 0.07:
            return None
        if field.name == "vendor_name":
            vendor_number = row.get("vendor_number", row.get("vendor_no"))
            return rng.choice(
                _VENDOR_NAMES.get(vendor_number, [f"Vendor {vendor_number}"])
            )
        return rng.choice(
            _CHOICES.get(field.name) or _BY_TYPE[field.dataType.typeName()]
        )

    rows = []
    for _ in range(num_rows):
        row: dict = {}
        for field in table_schema(feed):
            row[field.name] = generate_value(field, row)
        rows.append(row)
    duplicates = rng.choices(rows, k=num_rows // 10) + rows[:1] * (num_rows // 20)
    reloaded = [
        row | {"load_date": rng.choice(_DAYS)}
        for row in duplicates
        if "load_date" in row
    ]
    return rows + duplicates + reloaded


def _generate_csv_lines(rng: random.Random, feed: str) -> list[str]:
    columns = rng.sample(FEED_SCHEMAS[feed].names, k=len(FEED_SCHEMAS[feed]))
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    writer.writerow(
        name.title().replace("_", rng.choice(["", " "])) for name in columns
    )
    for row in _generate_feed_rows(rng, feed, 60 if feed in _ROWS else 8):
        writer.writerow(row[name] for name in columns)
    return buffer.getvalue().split("\r\n")
