"""Daily rates from an HTTP rate service, live or from its recorded answers.

Every distinct day is requested once: days are deduplicated before any request, stored
days are never requested (the load asks only for new days), and answers are logged as they
arrive, so later actions do not ask again. Live requests run on the executors, with
``concurrency`` partitions bounding the number of simultaneous requests. Recorded answers (one row per request attempt)
are looked up by url instead, taking each url's last attempt.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.rates import DEFAULT_ENDPOINT, extract_rate, rate_request_url
from starweave.session import scratch_path
from starweave.sources.fetch_log import FetchLog


def latest_answers(responses: DataFrame) -> DataFrame:
    """Per request url, the status and body of its highest attempt."""
    return responses.groupBy("request_url").agg(
        F.max_by(F.struct("attempt", "status", "body"), F.col("attempt")).alias("a")
    ).select("request_url", F.col("a.attempt").alias("attempt"), F.col("a.status").alias("status"),
             F.col("a.body").alias("body"))


def _fail_when_missing(rates: DataFrame, what: str) -> DataFrame:
    message = F.concat(F.lit(f"no {what} rate in the service's answer for "),
                       F.col("order_date").cast("string"))
    return rates.withColumn(
        "exchange_rate",
        F.when(F.col("exchange_rate").isNull(), F.raise_error(message))
         .otherwise(F.col("exchange_rate")))


def rates_from_responses(responses: DataFrame, endpoint: str = DEFAULT_ENDPOINT,
                         base: str = "USD", symbol: str = "CAD") -> Callable[[DataFrame], DataFrame]:
    """Rate source answering each day from the recorded responses of the service.

    The rate is the ``symbol`` entry of the answer's ``rates`` object, filed under the
    day requested whatever date the body names. A day whose answer lacks it fails.
    """
    answers = latest_answers(responses)

    def lookup(days: DataFrame, strict: bool = True) -> DataFrame:
        urls = days.select("order_date").distinct().withColumn(
            "request_url", rate_request_url(F.col("order_date"), endpoint, base, symbol))
        answered = urls.join(answers, "request_url", "left").select(
            "order_date", extract_rate(F.col("body"), symbol).alias("exchange_rate"))
        return _fail_when_missing(answered, symbol) if strict else answered
    return lookup


def http_fetch(timeout: float = 10.0, retries: int = 3, backoff: float = 1.0) -> Callable:
    """A fetch function for :func:`rates_from_http`: GET with timeout and retries.

    Retries on connection errors and 429/5xx answers, waiting ``backoff`` seconds times
    the attempt number. Returns the last body (or None).
    """
    def fetch(url: str) -> str | None:
        body = None
        for attempt in range(1, retries + 1):
            try:
                with urllib.request.urlopen(url, timeout=timeout) as resp:
                    return resp.read().decode("utf-8")
            except urllib.error.HTTPError as err:
                body = err.read().decode("utf-8", "replace")
                if err.code not in (429, 500, 502, 503, 504):
                    return body
            except (urllib.error.URLError, TimeoutError, OSError):
                body = None
            time.sleep(backoff * attempt)
        return body
    return fetch


def rates_from_http(fetch: Callable[[str], str | None] | None = None, endpoint: str = DEFAULT_ENDPOINT,
                    base: str = "USD", symbol: str = "CAD",
                    concurrency: int = 4, log: FetchLog | None = None) -> Callable[[DataFrame], DataFrame]:
    """Rate source calling the live service, one request per distinct day.

    ``fetch`` maps a url to a response body; it runs on the executors, so it must be
    picklable (the default uses only the standard library). Answers are kept in ``log``:
    with the log of a run that was stopped, only the days that it lacks are requested.
    """
    fetcher = fetch or http_fetch()

    def lookup(days: DataFrame, strict: bool = True) -> DataFrame:
        urls = days.select("order_date").distinct().withColumn(
            "request_url", rate_request_url(F.col("order_date"), endpoint, base, symbol))
        kept = log or FetchLog(days.sparkSession, scratch_path(days.sparkSession, "rate-answers", unique=True))
        kept.fetch(urls.select(F.col("request_url").alias("url")), fetcher, concurrency)
        bodies = kept.answers().select(F.col("url").alias("request_url"), "body")
        answered = urls.join(bodies, "request_url", "left").select(
            "order_date", extract_rate(F.col("body"), symbol).alias("exchange_rate"))
        return _fail_when_missing(answered, symbol) if strict else answered
    return lookup
