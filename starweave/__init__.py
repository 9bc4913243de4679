"""starweave: nested order documents woven into an incrementally loaded star schema on Spark.

The package turns order documents (one order per row, with its customer as a struct and
its lines as an array of structs) into two dimensions and three facts, looks up a daily
exchange rate for every order day, and appends to Parquet (or JDBC) warehouse tables only
the rows whose load key is not stored yet. Around that core it offers the reports, quality
checks, history builders and streaming variants a data team runs on such a warehouse.

Sub-packages:

- ``functions``  column expressions (order-time parsing, date keys, rate urls, JSON checks)
- ``operators``  DataFrame operators (flattening, as-of lookup, anti-join loads, keys,
                 skew-safe sequencing, graph grouping)
- ``sources``    readers for order documents, raw JSON lines, fetched pages, rate feeds
                 and the warehouse targets
- ``plans``      the jobs themselves: star-schema builders, loads, reports, histories
- ``streaming``  Structured Streaming versions of the dedup, revenue and load jobs
- ``jobs``       one function per named job taking ``(spark, data_dir)``
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
