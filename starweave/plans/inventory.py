"""Which fields raw JSON lines really carry, so that new or changed ones are noticed."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starweave.functions.json import allow_repeated_keys, is_array, is_object, json_type, single_json_value
from starweave.schemas import ORDER_DOCUMENT


def loaded_paths(kind: T.DataType = ORDER_DOCUMENT, path: str = "$") -> Iterator[str]:
    """Paths of all fields that a schema reads, the structs and arrays on the way included."""
    yield path
    if isinstance(kind, T.ArrayType):
        yield from loaded_paths(kind.elementType, f"{path}[]")
    elif isinstance(kind, T.StructType):
        for field in kind.fields:
            yield from loaded_paths(field.dataType, f"{path}.{field.name}")


def _kind(v: Column) -> Column:
    """JSON's own name for the type of a value."""
    name = json_type(v)
    simple = F.when(name == "STRING", "string").when(name == "BOOLEAN", "boolean").otherwise("number")
    return F.when(is_object(v), "object").when(is_array(v), "array").when(F.is_variant_null(v), "null").otherwise(simple)


def inventory_fields(lines: DataFrame, schema: T.StructType = ORDER_DOCUMENT) -> DataFrame:
    """Every path in raw JSON Lines (``file_name, line_no, body``) with the types found there.

    A path is ``$`` for the line, then ``.key`` for a member of an object and ``[]`` for any
    element of an array. Lines that are not one JSON value are left out; of repeated keys the
    last counts. Per path and json_type: occurrences, lines with one, the first and last
    file_name, and whether ``schema`` reads the path.

    Values are opened one level of nesting after the other, so there are as many steps as the
    deepest line has levels.
    """
    spark = lines.sparkSession
    allow_repeated_keys(spark)
    level = lines.select("file_name", "line_no", F.lit("$").alias("path"), single_json_value(F.col("body")).alias("v")).where("v is not null").checkpoint()
    rows = level.select("file_name", "line_no", "path", F.lit("").alias("json_type")).where("false")
    while not level.isEmpty():
        rows = rows.unionByName(level.select("file_name", "line_no", "path", _kind(F.col("v")).alias("json_type")))
        inner = level.lateralJoin(spark.tvf.variant_explode(F.col("v").outer()))
        path = F.when(F.col("key").isNull(), F.concat("path", F.lit("[]"))).otherwise(F.concat("path", F.lit("."), "key"))
        level = inner.select("file_name", "line_no", path.alias("path"), F.col("value").alias("v")).checkpoint()
    # A key can look like a path, so one line may hold a path at several levels.
    each = rows.groupBy("file_name", "line_no", "path", "json_type").agg(F.count("*").alias("n"))
    whole = each.groupBy("path", "json_type").agg(
        F.sum("n").alias("occurrences"), F.count("*").alias("lines"), F.min("file_name").alias("first_file"), F.max("file_name").alias("last_file"))
    return whole.withColumn("loaded", F.col("path").isin(list(loaded_paths(schema))))
