"""Warehouse targets: Parquet tables that are only ever appended to, and JDBC tables.

A Parquet target is a folder. Each load run appends its rows into its own sub-folder
``run-<id>``, written with overwrite, so repeating a run's append never duplicates rows
and a finished append is recognised by Spark's ``_SUCCESS`` marker. A target can also
name read-only *seed* locations (an existing warehouse snapshot) whose rows count as
stored without being copied.
"""

from __future__ import annotations

import json
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.schemas import STORED_TABLE_NAMES, WAREHOUSE_TABLES
from starweave.sources.catalog_tables import KeyTable
from starweave.sources.files import committed, list_dirs, mark_committed, path_exists, read_text, write_text

#: File in the folder of a run that replaced the table: the run folders it replaced.
REPLACED_RUNS = "_REPLACES"

#: File in the folder of a run that is stored once another table's run is: that run's folder.
STORED_WITH = "_STORED_WITH"


#: Partition of the key table that holds the keys of the seed locations.
SEED_KEYS = "seeds"


class ParquetTable:
    """An append-only Parquet table made of optional seed locations plus run folders.

    With ``key_buckets`` the load keys are also kept in so many buckets by key (see
    :class:`~starweave.sources.catalog_tables.KeyTable`), so that loads needn't shuffle them.
    """

    def __init__(self, spark: SparkSession, location: str, schema: T.StructType,
                 keys: tuple[str, ...], seeds: tuple[str, ...] = (), key_buckets: int | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self.keys = tuple(keys)
        self.seeds = tuple(seeds)
        self.key_buckets = key_buckets

    def _key_table(self) -> KeyTable:
        return KeyTable(self.spark, posixpath.join(self.location, "_keys"), self.schema, self.keys, self.key_buckets)

    def run_path(self, run_id: str) -> str:
        return posixpath.join(self.location, f"run-{run_id}")

    def has_run(self, run_id: str) -> bool:
        """True when run ``run_id`` has finished appending to this table."""
        return self._committed(self.run_path(run_id))

    def _committed(self, path: str) -> bool:
        if committed(self.spark, path):
            return True
        other = read_text(self.spark, posixpath.join(path, STORED_WITH))
        return other is not None and committed(self.spark, other)

    def _stored(self) -> tuple[tuple[str, ...], list[str]]:
        """Seed locations and run folders that hold the stored rows, without replaced ones."""
        runs = [d for d in list_dirs(self.spark, self.location)
                if d.startswith("run-") and self._committed(posixpath.join(self.location, d))]
        seeds, replaced = self.seeds, set()
        for run in runs:
            text = read_text(self.spark, posixpath.join(self.location, run, REPLACED_RUNS))
            if text is not None:
                seeds = ()
                replaced.update(json.loads(text))
        return seeds, [d for d in runs if d not in replaced]

    def committed_runs(self) -> list[str]:
        """Folders of the finished runs whose rows are stored."""
        return self._stored()[1]

    def locations(self) -> list[str]:
        """The folders and files of all stored rows: seeds plus every committed run folder."""
        seeds, runs = self._stored()
        return list(seeds) + [posixpath.join(self.location, d) for d in runs]

    def read(self) -> DataFrame:
        """All stored rows."""
        paths = self.locations()
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", "true")
        return reader.parquet(*paths).select(*self.schema.names)

    def read_keys(self, keys: tuple[str, ...] | None = None) -> DataFrame:
        """Only the load-key columns, so the scan reads nothing else."""
        if not self.key_buckets or tuple(keys or self.keys) != self.keys:
            return self.read().select(*(keys or self.keys))
        seeds, runs = self._stored()
        table = self._key_table()
        if seeds and not committed(self.spark, posixpath.join(self.location, "_seed_keys")):
            reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", "true")
            table.write(reader.parquet(*seeds), SEED_KEYS)
            mark_committed(self.spark, posixpath.join(self.location, "_seed_keys"))
        return table.read(runs + ([SEED_KEYS] if seeds else []))

    def write_run(self, rows: DataFrame, run_id: str, keep: tuple[str, ...] = (),
                  record_max: tuple[str, ...] = ()) -> None:
        """Write ``rows`` as run ``run_id``, which readers ignore until it is committed.

        Columns of ``keep`` are stored beside the table's own (for instance the delivery
        batch of a replay); readers of the table ignore them. For each column of
        ``record_max`` the run's largest value is written beside its rows, so later runs
        find the table's maximum without scanning it (see :meth:`max_of`).
        """
        cols = [F.col(f.name).cast(f.dataType) for f in self.schema.fields]
        rows.select(*cols, *keep).write.mode("overwrite").option("compression", "zstd").parquet(self.run_path(run_id))
        if self.key_buckets:
            self._key_table().write(self.read_run(run_id), posixpath.basename(self.run_path(run_id)))
        for column in record_max:
            top = self.read_run(run_id).agg(F.max(column)).first()[0]
            write_text(self.spark, posixpath.join(self.run_path(run_id), f"_MAX_{column}"),
                       "" if top is None else str(top))

    def commit_run(self, run_id: str) -> None:
        """Make the rows of a written run part of the table."""
        mark_committed(self.spark, self.run_path(run_id))

    def append(self, rows: DataFrame, run_id: str) -> None:
        """Append ``rows`` as run ``run_id``; repeating the call replaces, never duplicates."""
        self.write_run(rows, run_id)
        self.commit_run(run_id)

    def replace(self, rows: DataFrame, run_id: str) -> None:
        """Make ``rows`` the whole table; readers see the old rows until the new ones are complete."""
        self.write_replacement(rows, run_id)
        self.commit_run(run_id)

    def write_replacement(self, rows: DataFrame, run_id: str, keep: tuple[str, ...] = ()) -> None:
        """Write ``rows`` as a run that takes the place of all stored rows once it is committed."""
        replaced = self.committed_runs()
        self.write_run(rows, run_id, keep)
        write_text(self.spark, posixpath.join(self.run_path(run_id), REPLACED_RUNS), json.dumps(replaced))

    def max_of(self, column: str) -> int | None:
        """Largest stored value of an integer ``column``.

        Committed runs record their maximum when appended; the seed locations are scanned
        once and their maximum is recorded under the table folder. Only runs without a
        record (written by other tools) are scanned.
        """
        values = []
        if self.seeds:
            marker = posixpath.join(self.location, f"_SEED_MAX_{column}")
            text = read_text(self.spark, marker)
            if text is None:
                reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", "true")
                top = reader.parquet(*self.seeds).agg(F.max(column)).first()[0]
                text = "" if top is None else str(top)
                write_text(self.spark, marker, text)
            if text:
                values.append(int(text))
        for run in self.committed_runs():
            text = read_text(self.spark, posixpath.join(self.location, run, f"_MAX_{column}"))
            if text is None:
                reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", "true")
                top = reader.parquet(posixpath.join(self.location, run)).agg(F.max(column)).first()[0]
                text = "" if top is None else str(top)
            if text:
                values.append(int(text))
        return max(values) if values else None

    def read_run(self, run_id: str) -> DataFrame:
        """The rows run ``run_id`` appended."""
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", "true")
        return reader.parquet(self.run_path(run_id)).select(*self.schema.names)


class Warehouse:
    """The five star-schema tables under one root folder.

    ``seeds`` maps a table name to read-only locations holding rows already stored
    (for instance the current production snapshot). ``key_buckets`` is passed to the tables.
    """

    def __init__(self, spark: SparkSession, root: str, seeds: dict[str, list[str]] | None = None, key_buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seeds = {k: tuple(v) for k, v in (seeds or {}).items()}
        self.key_buckets = key_buckets

    @classmethod
    def seeded_from(cls, spark: SparkSession, root: str, data_dir: str, key_buckets: int | None = None) -> "Warehouse":
        """A warehouse at ``root`` whose stored rows start as the ``dw_*`` tables of ``data_dir``."""
        seeds = {}
        for name, stored in STORED_TABLE_NAMES.items():
            path = posixpath.join(data_dir.rstrip("/"), f"{stored}.parquet")
            if path_exists(spark, path):
                seeds[name] = [path]
        return cls(spark, root, seeds, key_buckets)

    def table(self, name: str) -> ParquetTable:
        schema, keys = WAREHOUSE_TABLES[name]
        return ParquetTable(self.spark, posixpath.join(self.root, name), schema, keys,
                            self.seeds.get(name, ()), self.key_buckets)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def replace_together(self, tables: dict[str, DataFrame], run_id: str, keep: tuple[str, ...] = ()) -> None:
        """Make each frame the whole of its table, all in the one step that commits the first.

        Columns of ``keep`` are stored beside the tables' own.
        """
        first, *others = tables
        for name, rows in tables.items():
            self.table(name).write_replacement(rows, run_id, keep)
        for name in others:
            write_text(self.spark, posixpath.join(self.table(name).run_path(run_id), STORED_WITH),
                       self.table(first).run_path(run_id))
        self.table(first).commit_run(run_id)

    def refused_path(self, run_id: str, name: str) -> str:
        """Folder of the rows that a run refused to append to a table."""
        return posixpath.join(self.root, "_refused", f"run-{run_id}", name)

    def staging_root(self, run_id: str) -> str:
        return posixpath.join(self.root, "_staging", f"run-{run_id}")

    def staging_path(self, run_id: str, name: str, part: str = "offered") -> str:
        return posixpath.join(self.staging_root(run_id), name, part)

    def run_summary_path(self, run_id: str) -> str:
        return posixpath.join(self.root, "_runs", f"run-{run_id}.json")

    def has_finished(self, run_id: str) -> bool:
        """True when run ``run_id`` has committed all its tables."""
        return path_exists(self.spark, self.run_summary_path(run_id))


class JdbcTable:
    """A warehouse table behind a JDBC url.

    Reads only the load-key columns (optionally split into ``num_partitions`` ranges of a
    numeric key) and appends rows repartitioned by the load key, so rows sharing a key
    are written by one task, i.e. in one transaction. ``column_map`` maps our column
    names to the target's; a target that generates ``order_detail_id`` itself gets
    none (``generated`` columns are dropped before writing).
    """

    def __init__(self, spark: SparkSession, url: str, dbtable: str, schema: T.StructType,
                 keys: tuple[str, ...], properties: dict | None = None,
                 column_map: dict[str, str] | None = None, generated: tuple[str, ...] = (),
                 num_partitions: int = 1, partition_column: str | None = None,
                 bounds: tuple[int, int] | None = None):
        self.spark = spark
        self.url = url
        self.dbtable = dbtable
        self.schema = schema
        self.keys = tuple(keys)
        self.properties = dict(properties or {})
        self.column_map = dict(column_map or {})
        self.generated = tuple(generated)
        self.num_partitions = num_partitions
        self.partition_column = partition_column
        self.bounds = bounds

    def _target(self, name: str) -> str:
        return self.column_map.get(name, name)

    def read_keys(self, keys: tuple[str, ...] | None = None) -> DataFrame:
        keys = keys or self.keys
        cols = ", ".join(self._target(k) for k in keys)
        query = f"(SELECT {cols} FROM {self.dbtable}) key_scan"
        reader = self.spark.read.format("jdbc").option("url", self.url).option("dbtable", query)
        for k, v in self.properties.items():
            reader = reader.option(k, v)
        if self.partition_column and self.bounds and self.num_partitions > 1:
            reader = (reader.option("partitionColumn", self._target(self.partition_column))
                      .option("lowerBound", str(self.bounds[0]))
                      .option("upperBound", str(self.bounds[1]))
                      .option("numPartitions", str(self.num_partitions)))
        df = reader.load()
        return df.select(*[F.col(self._target(k)).cast(self.schema[k].dataType).alias(k) for k in keys])

    def read(self) -> DataFrame:
        reader = self.spark.read.format("jdbc").option("url", self.url).option("dbtable", self.dbtable)
        for k, v in self.properties.items():
            reader = reader.option(k, v)
        df = reader.load()
        present = {c.lower(): c for c in df.columns}
        cols = []
        for f in self.schema.fields:
            src = present.get(self._target(f.name).lower())
            cols.append((F.col(src) if src else F.lit(None)).cast(f.dataType).alias(f.name))
        return df.select(*cols)

    def append(self, rows: DataFrame, run_id: str | None = None) -> None:
        out = rows.repartition(*self.keys)
        cols = [F.col(f.name).cast(f.dataType).alias(self._target(f.name))
                for f in self.schema.fields if f.name not in self.generated]
        writer = out.select(*cols).write.format("jdbc").mode("append") \
            .option("url", self.url).option("dbtable", self.dbtable)
        for k, v in self.properties.items():
            writer = writer.option(k, v)
        writer.save()
