"""Fetching with a log: nothing that was answered is asked for again. All answers are made up."""

import os
import tempfile

import pytest

from starweave.sources.fetch_log import FetchLog
from starweave.sources.rate_service import rates_from_http


def _counting(folder: str, stop_at: str | None = None):
    """A fetch that leaves a file for every request; it breaks off at one url until told not to."""
    def get(url: str) -> str | None:
        with open(os.path.join(folder, "requests"), "a", encoding="utf-8") as log:
            log.write(url + "\n")
        if url == stop_at and not os.path.exists(os.path.join(folder, "go-on")):
            raise RuntimeError("stopped")
        return None if url.startswith("bad") else f"{url} é\n\"}}"
    return get


def _requests(folder: str) -> list[str]:
    with open(os.path.join(folder, "requests"), encoding="utf-8") as log:
        return log.read().split()


def test_a_stopped_run_goes_on_where_it_was(spark):
    folder = tempfile.mkdtemp(prefix="fetch-")
    urls = spark.createDataFrame([(f"u{k:02}",) for k in range(40)] * 2 + [("bad1",), (None,)], "url string")
    log = FetchLog(spark, os.path.join(folder, "log"))
    assert log.answers().count() == 0
    with pytest.raises(Exception, match="stopped"):
        log.fetch(urls, _counting(folder, "u20"), concurrency=1)
    answered = {r["url"] for r in log.answers().collect()}
    assert answered == set(_requests(folder)) - {"u20", "bad1"} and answered
    # A line that was cut off is no answer.
    run = os.path.join(folder, "log", os.listdir(os.path.join(folder, "log"))[0])
    part = next(name for name in os.listdir(run) if name.endswith(".json"))
    with open(os.path.join(run, part), "a", encoding="utf-8") as file:
        file.write('{"url": "u20", "body": "cut o')
    open(os.path.join(folder, "go-on"), "w").close()
    silent = log.fetch(urls, _counting(folder, "u20"), concurrency=3)
    assert [r["url"] for r in silent.collect()] == ["bad1"]
    asked = _requests(folder)
    assert all(asked.count(url) == 1 for url in answered) and set(asked) == {f"u{k:02}" for k in range(40)} | {"bad1"}
    assert {r["url"]: r["body"] for r in log.answers().collect()} == {f"u{k:02}": f"u{k:02} é\n\"}}" for k in range(40)}


def test_a_repeated_task_asks_only_for_the_rest(spark):
    """What an earlier attempt of the same task logged counts, without a new run."""
    from starweave.sources.fetch_log import _answered_before, _opened

    folder = tempfile.mkdtemp(prefix="fetch-")
    with open(os.path.join(folder, "3-17.json"), "w", encoding="utf-8") as file:
        file.write('{"url": "a", "body": "x"}\n{"url": "b", "body": "y"}\n{"url": "c", "bo')
    with open(os.path.join(folder, "30-1.json"), "w", encoding="utf-8") as file:
        file.write('{"url": "d", "body": "x"}\n')
    fs, here = _opened(f"file:{folder}")
    assert _answered_before(fs, here, 3) == {"a", "b"} and _answered_before(fs, here, 4) == set()


def test_rates_are_requested_once(spark):
    folder = tempfile.mkdtemp(prefix="rates-")
    days = spark.sql("select explode(sequence(date'2020-01-01', date'2020-01-05')) as order_date")

    def get(url: str) -> str:
        with open(os.path.join(folder, "requests"), "a", encoding="utf-8") as log:
            log.write(url + "\n")
        return '{"rates": {"CAD": 1.25}}'

    log = FetchLog(spark, os.path.join(folder, "log"))
    for last in (3, 5, 5):
        found = rates_from_http(get, log=log)(days.where(f"day(order_date) <= {last}")).collect()
        assert len(found) == last and {str(r["exchange_rate"]) for r in found} == {"1.2500000000"}
    assert len(_requests(folder)) == 5
