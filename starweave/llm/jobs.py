"""One function per job over a folder of tables, taking (spark, data_dir).

Each applies an operator of this package with production settings to its whole table and
derives from the operator's output the columns that a report or a comparison needs.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.chat_repair import repair_conversations
from starweave.llm.divergence import audit_sources
from starweave.llm.duplicates import near_duplicates
from starweave.llm.fingerprints import edited_fingerprints, within_radius
from starweave.llm.hidden_markov import count_words, fit_markov, score_markov
from starweave.llm.language import fit_language, identify_language
from starweave.llm.merge_automaton import encode_words
from starweave.llm.packing import pack, tokenized_pieces
from starweave.llm.samples import fold
from starweave.llm.token_counts import count_tokens
from starweave.llm.toxicity import fit_toxicity, score_toxicity
from starweave.llm.url_rules import judge_urls
from starweave.llm.vector_search import top_products
from starweave.llm.whitening import whiten
from starweave.llm.words import bound_batches


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def _held_out(doc_id: str = "doc_id", remainder: int = 0) -> F.Column:
    """True for the fifth of the documents that models never learn from."""
    return F.coalesce(fold(doc_id) == remainder, F.lit(False))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Place documents(doc_id, text) in training sequences of 2048 tokens.

    Returns a row per piece: doc_id, piece, start, length, a checksum of its token ids, and
    its sequence_id and offset there.
    """
    pieces = tokenized_pieces(docs.select("doc_id", "text"), tokenizer_definition("byte_bpe_50k.json"))
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(digests)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return pack_documents(_table(spark, data_dir, "documents"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of near duplicates of every document, and whether the document is kept."""
    return near_duplicates(_table(spark, data_dir, "documents").select("doc_id", "text"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and offending sentences of every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, _table(spark, data_dir, "labels").where(~_held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, and whether a second language is close."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit_language(docs.where(~_held_out()))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", _held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a hidden Markov model and under word frequencies."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    # Texts are scored side by side, and more of them take fewer steps.
    bound_batches(spark, 16 << 20)
    seen = docs.where(~_held_out(remainder=1))
    counts = count_words(seen).checkpoint()
    model = fit_markov(seen, counts)
    return score_markov(docs, counts, model).select(
        "doc_id", _held_out(remainder=1).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.words).cast("bigint").alias("train_tokens"), "base_score", "score")


#: Bits by which a fingerprint may differ to count as near, and blocks of the searched tables.
NEAR_BITS, BLOCKS = 3, 4


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited text's and the next document's.

    found_near is the number of different fingerprints in the corpus within NEAR_BITS of the
    document's, its own included, for every fiftieth document.
    """
    found = edited_fingerprints(_table(spark, data_dir, "documents")).checkpoint()
    asked = found.where("doc_id % 50 = 0")
    near = within_radius(asked, found, radius=NEAR_BITS, blocks=BLOCKS).groupBy(F.col("query").alias("fingerprint")).agg(F.count("*").alias("found_near"))
    counts = asked.select("doc_id", "fingerprint").join(near, "fingerprint").select("doc_id", "found_near")
    return found.join(counts, "doc_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "found_near")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and checksum of every document's word-level token ids, and of the decoded text."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = encode_words(docs, tokenizer_definition("word_bpe_49k.json"))
    return found.select("doc_id", F.expr("bigint(length(ids) / 4)").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


#: Hosts, with their subdomains, and beginnings of paths that are always allowed or blocked.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the url of every page is allowed or blocked, and the rule that says so."""
    return judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth vector the 20 others with the greatest inner products."""
    return top_products(_table(spark, data_dir, "embeddings"))


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every turn of every conversation, with its repaired role and its rendered text."""
    return repair_conversations(_table(spark, data_dir, "conversations"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the 32 main components of all of them, each with variance 1."""
    return whiten(_table(spark, data_dir, "embeddings"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the words of each source are from each other source's, and which words tell it apart."""
    return audit_sources(_table(spark, data_dir, "documents"))


#: Tokens that a model reads at once; longer documents are marked.
CONTEXT = 512


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a model's context."""
    found = count_tokens(_table(spark, data_dir, "documents"), tokenizer_definition("byte_bpe_50k.json"))
    return found.withColumn("over_limit", F.col("n_tokens") > CONTEXT)
