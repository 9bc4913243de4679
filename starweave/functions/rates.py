"""Rate-service expressions: request urls and reading a rate out of a response body."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starweave.functions.json import field, is_number, is_object, is_string, single_json_value

#: Endpoint of the daily rate service; the day and the currency pair are appended.
DEFAULT_ENDPOINT = "https://fx.ratesvc.example/api/"


def rate_request_url(day: Column, endpoint: str = DEFAULT_ENDPOINT, base: str = "USD",
                     symbol: str = "CAD") -> Column:
    """``endpoint`` + day as ``yyyy-MM-dd`` + ``?symbols=<symbol>&base=<base>``, url-encoded."""
    return F.concat(F.lit(endpoint), F.trim(F.date_format(day, "yyyy-MM-dd")),
                    F.lit("?symbols="), F.url_encode(F.lit(symbol)),
                    F.lit("&base="), F.url_encode(F.lit(base)))


def extract_rate(body: Column, symbol: str = "CAD") -> Column:
    """The number under ``rates.<symbol>`` as decimal(18,10).

    Null when the body is empty or not exactly one JSON value, has no ``rates`` object,
    or its entry for ``symbol`` is absent or not a number.
    """
    v = single_json_value(body)
    entry = field(v, f"$.rates.{symbol}")
    return F.when(is_object(field(v, "$.rates")) & is_number(entry),
                  F.try_variant_get(entry, "$", "decimal(18,10)"))


def quote_date(body: Column) -> Column:
    """The response's own ``date`` field as a date, or null."""
    v = single_json_value(body)
    d = field(v, "$.date")
    return F.when(is_string(d), F.try_variant_get(d, "$", "string").try_cast("date"))
