"""JSON checks on raw text, all JVM-side (Spark's variant type plus a syntax check).

``try_parse_json`` reads the first JSON value of a text and ignores anything after it,
and so does the length of an array. A text is therefore taken to be *one* JSON value only
when it makes an array of one element by itself and of two with another element after it:
whatever closes the array early hides that second element.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Variant type names (as ``schema_of_variant`` prints them) of JSON integers.
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def single_json_value(text: Column) -> Column:
    """The parsed variant when ``text`` is exactly one JSON value, else null."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.when(alone & followed, F.try_parse_json(text))


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let objects repeat a key in this session; the last value counts.

    Spark otherwise takes such a text for broken JSON. The setting must be on when a frame
    that parses JSON is built.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_type(v: Column) -> Column:
    """Type name of a variant value (``OBJECT<...>``, ``ARRAY<...>``, ``STRING``, ``VOID`` ...)."""
    return F.schema_of_variant(v)


def field(v: Column, path: str) -> Column:
    """A sub-value of a variant as a variant (SQL null when absent)."""
    return F.variant_get(v, path, "variant")


def is_absent_or_null(v: Column) -> Column:
    return v.isNull() | F.is_variant_null(v)


def is_integer(v: Column) -> Column:
    return json_type(v).isin(*INTEGER_TYPES)


def is_number(v: Column) -> Column:
    t = json_type(v)
    return t.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def reads_as_number(v: Column) -> Column:
    """True for a JSON number and for a string that holds exactly one."""
    text = F.try_variant_get(v, "$", "string")
    return is_number(v) | (is_string(v) & text.rlike(r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?\z"))


def reads_as_integer(v: Column) -> Column:
    """True for a JSON integer and for a string that holds exactly one."""
    text = F.try_variant_get(v, "$", "string")
    return is_integer(v) | (is_string(v) & text.rlike(r"^-?(0|[1-9]\d*)\z") & text.try_cast("bigint").isNotNull())


def is_string(v: Column) -> Column:
    return json_type(v) == "STRING"


def is_object(v: Column) -> Column:
    """True for a JSON object (a cast that reads at most one field, while the type name walks the value)."""
    return F.try_variant_get(v, "$", "struct<id: variant>").isNotNull()


def is_array(v: Column) -> Column:
    """True for a JSON array."""
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()
