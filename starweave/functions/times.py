"""Order-time parsing.

``created_at`` is ISO-8601 text written in the shop's wall clock, usually with a UTC
offset. The warehouse files an order under the day *written* in that text: the offset is
read but never applied, so ``2020-03-06T23:30:00-05:00`` stays on 6 March whatever the
session time zone, and daylight-saving gaps cannot move a time. Digits beyond
microseconds are cut, not rounded.

Everything here is a built-in Spark expression (regex, substring, cast), so parsing stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starweave.schemas import FIRST_WEEK_START

#: Accepted order-time text: date, ``T`` or one space, clock, optional 1-9 fraction
#: digits, then optionally ``Z`` or a ``+HH:mm`` / ``-HH:mm`` offset.
ISO_ORDER_TIME = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})?\z"
)


def _part(text: Column, group: int) -> Column:
    return F.regexp_extract(text, ISO_ORDER_TIME, group)


def order_time(text: Column, formats: tuple[str, ...] = ()) -> Column:
    """Wall-clock ``timestamp_ntz`` of an order-time text, or null when it does not parse.

    A text that is not ISO-8601 is read by the first of ``formats`` (Spark's date and time
    patterns) that fits it. No time zone is consulted, so hours that a change of clocks skips
    stay as they are written.

    The pattern check makes the accepted forms exact; the cast to ``timestamp_ntz`` then
    reads the written date and clock, ignores any offset and cuts digits beyond
    microseconds. An impossible date or clock (30 February, 25:00) casts to null.
    """
    found = F.when(text.rlike(ISO_ORDER_TIME), text.try_cast("timestamp_ntz"))
    # The first function only tells whether a format fits; its own result depends on the session's zone.
    others = (F.when(F.try_to_timestamp(text, F.lit(f)).isNotNull(), F.to_timestamp_ntz(text, F.lit(f))) for f in formats)
    return F.coalesce(found, *others) if formats else found


def order_time_or_fail(text: Column) -> Column:
    """Like :func:`order_time`, but a null or unparseable text fails the job."""
    parsed = order_time(text)
    message = F.concat(F.lit("created_at is null or not an ISO-8601 date and time: "),
                       F.coalesce(text, F.lit("<null>")))
    return F.when(parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def date_key(ts: Column) -> Column:
    """The day of a timestamp as the integer ``yyyyMMdd``."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def date_from_key(key: Column) -> Column:
    """Inverse of :func:`date_key`: the date of a ``yyyyMMdd`` integer."""
    return F.make_date((key / 10000).cast("int"), ((key / 100) % 100).cast("int"),
                       (key % 100).cast("int"))


def month_of_key(key: Column) -> Column:
    """``yyyyMM`` of a ``yyyyMMdd`` date key."""
    return (key / 100).cast("int")


def order_week(day: Column, first_week_start: str = FIRST_WEEK_START) -> Column:
    """1-based delivery week of a day: 1 + whole weeks since the first week's Monday."""
    return (F.floor(F.datediff(day, F.lit(first_week_start).cast("date")) / 7) + 1).cast("int")


def written_offset_minutes(text: Column) -> Column:
    """Minutes east of UTC of a numeric ``±HH:mm`` offset; null for ``Z`` or no offset."""
    offset = _part(text, 6)
    sign = F.when(offset.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    hours = F.substring(offset, 2, 2).cast("int")
    minutes = F.substring(offset, 5, 2).cast("int")
    return F.when(offset.rlike(r"^[+-]\d{2}:\d{2}$"), sign * (hours * 60 + minutes))


def utc_date(text: Column) -> Column:
    """Date of the written time minus its numeric offset, i.e. the day in UTC.

    Integer arithmetic on the written date and seconds of day, so no time zone is
    consulted. Null when the text has no numeric offset or does not parse.
    """
    written = order_time(text)
    seconds = (F.hour(written) * 3600 + F.minute(written) * 60 + F.second(written)
               - written_offset_minutes(text) * 60)
    return F.date_add(written.cast("date"), F.floor(seconds / 86400).cast("int"))
