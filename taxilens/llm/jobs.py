"""One job per operator over the tables of a data folder.

Each takes ``(spark, data_dir)`` and returns a DataFrame computed from all rows
of its table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.llm.byte_bpe import token_digests
from taxilens.llm.divergence import rank_divergence
from taxilens.llm.embeddings import embedding_groups
from taxilens.llm.language import predict_languages
from taxilens.llm.language_model import score_documents
from taxilens.llm.mixing import draw_mix
from taxilens.llm.near_duplicates import near_duplicate_groups
from taxilens.llm.packing import cut_stream, token_stream
from taxilens.llm.pages import extract_pages
from taxilens.llm.quality import document_quality
from taxilens.llm.search import rank_documents
from taxilens.llm.sharding import assign_shards


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine similarity of 0.95 or more."""
    return embedding_groups(_table(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(_table(spark, data_dir, "pages"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of what they decode to."""
    return token_digests(_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles or more."""
    return near_duplicate_groups(_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document among eight shards, and its shard among nine."""
    return assign_shards(_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of sources by weight takes."""
    taken = F.col("size") * F.size("draws")
    return draw_mix(_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", taken.cast("long").alias("taken"), "draws"
    )


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return document_quality(_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"),
        *(f"measures.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "base_failed",
        "kept",
        "quality",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return predict_languages(_table(spark, data_dir, "documents"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a language model of the others."""
    return score_documents(_table(spark, data_dir, "documents"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that tell each from the rest."""
    return rank_divergence(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the token ids of every document lie in sequences of 4,096."""
    return cut_stream(token_stream(_table(spark, data_dir, "documents"))).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that resemble each benchmark item most."""
    ranked = rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return ranked.withColumnRenamed("query_id", "item_id")
