"""Tables of Spark's session catalog: checked appends, and load keys laid out by key.

A load compares the keys it offers with all stored ones. If these lie in buckets by key, only
the offered keys have to move, however large the batch is; Spark plans the join so by itself.
Tables are defined over folders, so any session can define them again and nothing depends on
a metastore.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.sources.files import path_exists

def append_rows(rows: DataFrame, table: str, by_name: bool = True) -> None:
    """Append rows to a catalog table, matching columns by name or by position.

    By name, columns may come in any order. By position, their names must be those of the
    table in its order, so that columns of one type can't be swapped unnoticed. Either way a
    missing or further column, or one of another type, fails before anything is written.
    """
    wanted = {f.name: f.dataType for f in rows.sparkSession.table(table).schema.fields}
    if by_name:
        if sorted(rows.columns) != sorted(wanted):
            raise ValueError(f"{table} has the columns {', '.join(wanted)}, not {', '.join(rows.columns)}")
        rows = rows.select(*wanted)
    if rows.columns != list(wanted):
        raise ValueError(f"{table} has the columns {', '.join(wanted)} in this order, not {', '.join(rows.columns)}")
    other = [f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields if f.dataType != wanted[f.name]]
    if other:
        raise ValueError(f"{table} has other types than {', '.join(other)}")
    rows.write.insertInto(table)


class KeyTable:
    """The load keys of a warehouse table, in buckets by key and one partition for each run."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, keys: tuple[str, ...], buckets: int):
        self.spark, self.keys = spark, tuple(keys)
        self.name = "keys_" + hashlib.sha1(f"{folder}|{buckets}".encode()).hexdigest()[:16]
        columns = ", ".join(f"`{k}` {schema[k].dataType.simpleString()}" for k in keys)
        by = ", ".join(f"`{k}`" for k in keys)
        place = folder.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}, run STRING) USING parquet PARTITIONED BY (run) "
                  f"CLUSTERED BY ({by}) SORTED BY ({by}) INTO {buckets} BUCKETS LOCATION '{place}'")
        # Another session may have written partitions that this one doesn't know.
        if path_exists(spark, folder):
            spark.catalog.recoverPartitions(self.name)

    def write(self, rows: DataFrame, run: str) -> None:
        """Store the distinct keys of a run's rows; repeating the call replaces them."""
        keys = rows.select(*self.keys).distinct().repartition(*self.keys)
        self.spark.sql(f"INSERT OVERWRITE {self.name} PARTITION (run = :run) SELECT * FROM {{keys}}", args={"run": run}, keys=keys)

    def read(self, runs: list[str]) -> DataFrame:
        """The keys of the given runs; a key that several runs brought comes once for each."""
        return self.spark.table(self.name).where(F.col("run").isin(runs)).select(*self.keys)
