"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)``, where ``docs`` is a stored Parquet
table as read.  It works on everything that the stage before it kept, and its
result is stored before the next one reads it.  All but
the last return documents with the columns they came with.

Every row is judged by itself, also where rows repeat a doc_id.  Of rows that
repeat both doc_id and text, one stays.  A null doc_id is an id like any other,
smaller than all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sonarch.llm.exact_dedup import dedup_exact
from sonarch.llm.jobs import tokenizer_file
from sonarch.llm.ngram_join import similar_groups
from sonarch.llm.packing import pack_documents
from sonarch.llm.quality_trees import judge_quality, train_quality
from sonarch.llm.suffix_dedup import remove_repeats
from sonarch.session import run_dir


def _key() -> Column:
    """A stored row's file and its number in it, which stay the same however the files are split among tasks."""
    return F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with the row's key as part of the id, which makes it unique and keeps the order of ids."""
    return docs.withColumn("doc_id", F.struct("doc_id", _key().alias("key")))


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose keys are in ``kept``."""
    rows = docs.select(F.struct("*").alias("doc"), _key().alias("key"))
    return rows.join(kept.select("doc_id.key"), "key", "left_semi").select("doc.*")


def drop_poor_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules; the trees learn from the labelled ones."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return _only(docs, judge_quality(_keyed(docs), train_quality(docs, labels)).where("kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return _only(docs, dedup_exact(_keyed(docs)).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    return _only(docs, similar_groups(_keyed(docs)).where(F.col("component_id") == F.col("doc_id")))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove long passages that occur elsewhere; a document of which nothing is left goes."""
    left = remove_repeats(_keyed(docs), with_text=True).where("n_removed < n_bytes or n_bytes = 0")
    rows = docs.select(F.struct("*").alias("doc"), _key().alias("key")).join(left.select("doc_id.key", "kept_text"), "key")
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast(docs.schema["n_chars"].dataType)}
    return rows.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every remaining document in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_poor_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("suffix-array dedup", cut_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, folder = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
