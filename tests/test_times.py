"""Order-time parsing keeps the written wall clock in any session time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starweave.functions.times import date_key, order_time, utc_date

CASES = [
    ("2020-03-06T23:30:00-05:00", dt.datetime(2020, 3, 6, 23, 30), 20200306, dt.date(2020, 3, 7)),
    ("2020-03-08 02:30:00-05:00", dt.datetime(2020, 3, 8, 2, 30), 20200308, dt.date(2020, 3, 8)),
    ("2020-03-06T09:15:00Z", dt.datetime(2020, 3, 6, 9, 15), 20200306, None),
    ("2020-03-06T09:15:00", dt.datetime(2020, 3, 6, 9, 15), 20200306, None),
    ("2020-03-06T09:15:00.123456789+09:00", dt.datetime(2020, 3, 6, 9, 15, 0, 123456), 20200306,
     dt.date(2020, 3, 6)),
    ("2020-03-06T01:15:00.5+09:00", dt.datetime(2020, 3, 6, 1, 15, 0, 500000), 20200306, dt.date(2020, 3, 5)),
    ("2020-02-30T01:00:00Z", None, None, None),
    ("03/07/2020", None, None, None),
    (None, None, None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_wall_clock_in_any_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(c[0],) for c in CASES], "t string")
        ts = order_time(F.col("t"))
        got = df.select(ts.alias("ts"), date_key(ts).alias("k"), utc_date(F.col("t")).alias("u")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    for (text, want_ts, want_key, want_utc), row in zip(CASES, got):
        assert row.ts == want_ts, text
        assert row.k == want_key, text
        assert row.u == want_utc, text
