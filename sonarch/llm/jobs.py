"""Jobs that run one training-data operator over a whole landed table.

Each takes ``(spark, data_dir)``; ``data_dir`` holds ``documents.parquet``,
``pages.parquet``, ``labels.parquet`` and ``embeddings.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sonarch.llm.exact_dedup import dedup_exact
from sonarch.llm.hyper_language import predict_language, train_languages
from sonarch.llm.ngram_join import similar_groups
from sonarch.llm.packing import pack_documents
from sonarch.llm.piece_matching import encode_pieces
from sonarch.llm.quality_trees import judge_quality, train_quality
from sonarch.llm.suffix_dedup import remove_repeats
from sonarch.llm.toxicity import score_toxicity, train_toxicity
from sonarch.llm.virtual_slots import edit_map, read_map, shard_records, slot_records, write_map
from sonarch.llm.warc import read_archives, write_archives
from sonarch.llm.whitening import fit_whitening, identity_error, whiten
from sonarch.llm.wrapper import extract_text, induce_wrappers
from sonarch.session import run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fold(doc_id: str, folds: int) -> Column:
    """Fold of a document by the CRC-32 of its id's text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(0))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; every fifth document is held out of training."""
    docs = _table(spark, data_dir, "documents")
    held_out = _fold("doc_id", 5) == 0
    found = predict_language(docs, train_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into training sequences of 2048 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and quality verdict of every document."""
    docs = _table(spark, data_dir, "documents")
    return judge_quality(docs, train_quality(docs, _table(spark, data_dir, "labels")))


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the documents is held out of training."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = _fold("doc_id", 4) == 2
    scored = score_toxicity(docs, train_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of all those with the same text."""
    return dedup_exact(_table(spark, data_dir, "documents"))


def main_text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, without the parts that the pages of its host share."""
    pages = _table(spark, data_dir, "pages")
    return extract_text(pages, induce_wrappers(pages))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 200 bytes or more that occur elsewhere too."""
    return remove_repeats(_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by sharing at least 80 % of their five-word shingles."""
    return similar_groups(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in the shared work folder and read the records back."""
    folder = run_dir(spark, "warc")
    write_archives(_table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def piece_ids_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentence-piece ids of every document, and whether they decode to its text."""
    return encode_pieces(_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), with_ids=True)


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Shard and place in it of every document, with near equal bytes in all shards."""
    folder = run_dir(spark, "shards")
    slot_records(_table(spark, data_dir, "documents")).write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")
    write_map(edit_map(records, shards), f"{folder}/map", version=1)
    placed = shard_records(records, read_map(spark, f"{folder}/map", version=1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the first eight components of all, in standard deviations, one row per component."""
    vectors, folder = _table(spark, data_dir, "embeddings"), run_dir(spark, "whitened")
    model = fit_whitening(vectors, many=8)
    whiten(vectors, model).write.parquet(f"{folder}/vectors")
    whitened = spark.read.parquet(f"{folder}/vectors")
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    long = whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened"))
    return long.select("vec_id", (F.col("k") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                       F.col("deviation").try_cast("long").alias("deviation"), "whitened", F.get(shares, "k").alias("explained"),
                       F.lit(identity_error(whitened, len(model.variances))).alias("identity_error"), F.col("deviation").alias("exact_deviation"))
