"""Helpers comparing a Spark result with rows from a DuckDB query or a brute-force model."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

INPUT_TABLES = ["order_docs", "order_json_text", "doc_fetches", "rate_quotes", "rate_responses",
                "dw_exchange_rate", "dw_customer", "dw_product", "dw_order", "dw_order_detail"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v == v else v)
    if hasattr(v, "asDict"):
        # A Spark struct compares like a mapping of field names, as DuckDB returns it.
        return _norm(v.asDict(recursive=True))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(spark_rows, expected_rows, label: str = "") -> None:
    got, want = multiset(spark_rows), multiset(expected_rows)
    if got != want:
        extra = list((got - want).elements())[:5]
        missing = list((want - got).elements())[:5]
        raise AssertionError(f"{label}: {sum(got.values())} rows vs {sum(want.values())} expected;"
                             f" unexpected {extra}; missing {missing}")
