"""Column expressions: pure functions from Columns to Columns, all JVM-side."""

from starweave.functions.times import (
    ISO_ORDER_TIME, date_key, order_time, order_time_or_fail, order_week, utc_date,
    written_offset_minutes,
)

__all__ = [
    "ISO_ORDER_TIME", "date_key", "order_time", "order_time_or_fail", "order_week",
    "utc_date", "written_offset_minutes",
]
