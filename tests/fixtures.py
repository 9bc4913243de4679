"""Small hand-written inputs for the load tests (made up for the tests)."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.schemas import ORDER_DOCUMENT


def _line(i, pid, sku, name, price):
    return {"id": i, "product_id": pid, "product_sku": sku, "product_name": name, "price": price}


ADA = {"id": 10, "name": "Ada", "email": "ada@example.com"}
KETTLE = (1, "SKU-1", "Kettle", 10.00)

# Batch 1: a duplicated order, one product bought twice in an order, a null email and a
# Saturday order without lines.
BATCH_1 = [
    {"id": 1, "customer": ADA, "total_price": 30.00, "created_at": "2020-03-06T09:15:00-05:00",
     "line_items": [_line(101, *KETTLE), _line(102, 2, "SKU-2", "Mug", 20.00)]},
    {"id": 1, "customer": ADA, "total_price": 30.00, "created_at": "2020-03-06T09:15:00-05:00",
     "line_items": [_line(101, *KETTLE), _line(102, 2, "SKU-2", "Mug", 20.00)]},
    {"id": 2, "customer": ADA, "total_price": 20.00, "created_at": "2020-03-06T23:30:00-05:00",
     "line_items": [_line(201, *KETTLE), _line(202, *KETTLE)]},
    {"id": 3, "customer": {"id": 11, "name": "Bo", "email": None}, "total_price": 5.00,
     "created_at": "2020-03-07T12:00:00-05:00", "line_items": []},
]

# Batch 2 resends order 2 with a new email, total and lines, renames product 2 and brings
# a new customer with two different emails.
BATCH_2 = [
    {"id": 2, "customer": {"id": 10, "name": "Ada", "email": "ada.new@example.com"}, "total_price": 45.00,
     "created_at": "2020-03-06T23:30:00-05:00",
     "line_items": [_line(201, *KETTLE), _line(202, *KETTLE), _line(203, *KETTLE),
                    _line(204, 3, "SKU-3", "Tray", 15.00)]},
    {"id": 4, "customer": {"id": 12, "name": "Cy", "email": "cy@example.com"}, "total_price": 20.00,
     "created_at": "2020-03-09T08:00:00-05:00",
     "line_items": [_line(401, 2, "SKU-2", "Large mug", 20.00)]},
    {"id": 5, "customer": {"id": 12, "name": "Cy", "email": "cy.work@example.com"}, "total_price": 15.00,
     "created_at": "2020-03-09T09:00:00-05:00",
     "line_items": [_line(501, 3, "SKU-3", "Tray", 15.00)]},
]


def documents(spark: SparkSession, docs: list[dict], batch_no: int | None = None) -> DataFrame:
    """Order documents parsed from JSON text with the document schema."""
    text = [json.dumps(d) for d in docs]
    df = spark.read.schema(ORDER_DOCUMENT).json(spark.sparkContext.parallelize(text, 2))
    if batch_no is not None:
        df = df.withColumn("batch_no", F.lit(batch_no))
    return df


def quotes(spark: SparkSession) -> DataFrame:
    """USD to CAD quotes for the Friday and the Monday, nothing for the weekend."""
    rows = [(date(2020, 3, 6), "USD", "CAD", Decimal("1.3425")),
            (date(2020, 3, 9), "USD", "CAD", Decimal("1.3600"))]
    return spark.createDataFrame(rows, "rate_date date, base string, symbol string, rate decimal(18,10)")
