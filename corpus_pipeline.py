"""From raw documents to packed training sequences, as four stages over Parquet tables.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written and read
again as the next stage's docs, so an interrupted run can go on from the last table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.duplicates import near_duplicates
from starweave.llm.jobs import pack_documents
from starweave.llm.language import fit_language, identify_language
from starweave.llm.toxicity import fit_toxicity, score_toxicity
from starweave.llm.words import bound_batches
from starweave.session import scratch_path


def _carried(docs: DataFrame) -> DataFrame:
    """The text beside a struct of all other columns, so that results never clash with these."""
    return docs.select("text", F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"))


def _restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of docs from rows that :func:`_carried` made."""
    return found.select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model trained on the labelled ones finds more likely clean than toxic."""
    bound_batches(spark)
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _restored(score_toxicity(_carried(docs), model).where("score < 0.5"), docs)


def in_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one language: neither without letters nor torn between two languages.

    If no document names its language, all that have a letter stay.
    """
    bound_batches(spark)
    found = identify_language(_carried(docs), fit_language(docs))
    has_language = (F.col("lang_pred") != "und") | F.col("text").rlike(r"\p{L}")
    return _restored(found.where(has_language & ~F.col("ambiguous")), docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest id.

    Near duplicates share at least 80 % of their runs of five words. Ids can repeat or be
    null, so every row gets a key of its own, written before the search.
    """
    bound_batches(spark)
    folder = scratch_path(spark, "corpus-rows", unique=True)
    docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    found = near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text"), percent=80)
    named = found.select(F.col("doc_id").alias("key"), "component_id").join(rows.select("key", "row.doc_id"), "key")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("first"))
    return rows.join(first.select("first.key"), "key", "left_semi").select("row.*")


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    bound_batches(spark)
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("language", in_known_language),
    ("near duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to documents; tables between them go to the checkpoint folder."""
    folder = scratch_path(spark, "corpus", unique=True)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
