"""Turn a folder of documents into tokens for training a language model.

``STAGES`` runs in order; each stage takes ``(spark, docs, data_dir)`` and
returns a DataFrame.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from taxilens.llm.byte_bpe import encode_documents
from taxilens.llm.language import keep_identified
from taxilens.llm.mixing import mixed_documents
from taxilens.llm.near_duplicates import drop_near_duplicates
from taxilens.llm.quality import keep_good_documents
from taxilens.session import shared_root


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the quality rules reject."""
    return keep_good_documents(docs)


def filter_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents whose text shows no language."""
    return keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source by its weight; a document may come twice."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, one row per row of the mix."""
    return encode_documents(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", drop_copies),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``data_dir``.

    Each stage's result is written as Parquet to a new folder of this run, and
    the next stage reads it from there, so no stage is computed twice.
    """
    folder = f"{shared_root(spark)}/taxilens/corpus/{uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
