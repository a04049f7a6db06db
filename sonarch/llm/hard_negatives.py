"""Hard negatives: for an anchor and a positive, the closest vectors of other labels that aren't too close.

All vectors are packed into R-trees, one per part of the table, and stored leaf
by leaf.  Each part is read by one task, which holds its tree and lets the
anchors stream past it; the best of every part are then ranked together.  Parts
are slabs along the first coordinate and hold a bounded number of vectors
however many share a value.

Vectors become whole numbers ``floor(scale * x)``, so scores are exact.  Rows with
a null id, label or vector, or with a null, infinite or undefined entry, take no
part.  Of rows that repeat an id, the one with the smallest label and vector
counts.  Shorter vectors end in zeros.  An anchor without positives, or whose
windows are empty, gives no rows.  Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sonarch.llm.rtree import Tree, tile
from sonarch.llm.vector_batches import usable_vectors, whole_numbers
from sonarch.session import run_dir

WINDOWS = "array<struct<positive_id:long,positive_score:long,low:long,high:long>>"
ROWS = f"part int, kind int, ids array<long>, labels array<long>, vectors array<long>, windows {WINDOWS}"


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and whole-number vector of the rows that take part, once per id."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            usable, matrix = usable_vectors(b.column(2))
            mask = pa.array(usable)
            yield pa.RecordBatch.from_arrays([b.column(0).filter(mask), b.column(1).filter(mask), pa.array(whole_numbers(matrix, scale).tolist(), pa.list_(pa.int64()))],
                                             ["vec_id", "label", "vector"])

    named = rows.where("vec_id is not null and label is not null and embedding is not null").select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    whole = named.mapInArrow(convert, "vec_id long, label long, vector array<long>")
    return whole.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")


def _matrix(vectors: list[np.ndarray]) -> np.ndarray:
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)), dtype=np.int64)
    for k, v in enumerate(vectors):
        out[k, : len(v)] = v
    return out


def pack(vectors: DataFrame, parts: int, leaf: int) -> DataFrame:
    """One row per leaf: its part, and the ids, labels and vectors in it."""

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [b for b in batches if b.num_rows]
        if not table:
            return
        part, ids, labels = (np.concatenate([b.column(k).to_numpy(zero_copy_only=False) for b in table]) for k in range(3))
        whole = _matrix([v for b in table for v in b.column(3).to_numpy(zero_copy_only=False)])
        for rows in tile(whole, leaf):
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(part[0])], pa.int32()), pa.array([0], pa.int32()), pa.array([ids[rows]], pa.list_(pa.int64())), pa.array([labels[rows]], pa.list_(pa.int64())),
                 pa.array([whole[rows].ravel()], pa.list_(pa.int64())), pa.nulls(1, windows)], ["part", "kind", "ids", "labels", "vectors", "windows"])

    windows = pa.list_(pa.struct([(name, pa.int64()) for name in ("positive_id", "positive_score", "low", "high")]))
    slabs = vectors.repartitionByRange(parts, F.coalesce(F.get("vector", 0), F.lit(0)), "vec_id")
    return slabs.select(F.spark_partition_id().alias("part"), "vec_id", "label", "vector").mapInArrow(leaves, ROWS)


def _search(leaves: DataFrame, queries: DataFrame, parts: int, same: bool, k: int) -> DataFrame:
    """The best ``k`` rows of each part for every query and window: anchor_id, positive_id, positive_score, found_id, score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, tree = None, [], None
        for b in batches:
            out: list[tuple] = []
            for at, kind, ids, labels, flat, windows in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), *(b.column(c).to_numpy(zero_copy_only=False) for c in (2, 3, 4)), b.column(5).to_pylist()):
                if at != part:
                    part, held, tree = at, [], None
                if kind == 0:
                    held.append((ids, labels, flat.reshape(len(ids), len(flat) // len(ids))))
                elif held:
                    tree = tree or Tree(held)
                    width, query = held[0][2].shape[1], flat
                    query = np.pad(query[:width], (0, max(0, width - len(query))))
                    spans = [(w["low"], w["high"]) for w in windows] if windows else [(None, None)]
                    for w, rows in enumerate(tree.search(query, labels[0], same, spans, k + same)):
                        of = (windows[w]["positive_id"], windows[w]["positive_score"]) if windows else (None, None)
                        out += [(int(ids[0]), *of, i, -s) for s, i in rows if i != ids[0]]
            columns = list(zip(*out)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive_id", "positive_score", "found_id", "score"])

    everywhere = queries.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(1).alias("kind"),
                                F.array("vec_id").alias("ids"), F.array("label").alias("labels"), F.col("vector").alias("vectors"), "windows")
    rows = leaves.unionByName(everywhere).repartition(parts, "part").sortWithinPartitions("part", "kind")
    return rows.mapInArrow(run, "anchor_id long, positive_id long, positive_score long, found_id long, score long")


def _first(found: DataFrame, per: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*per).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                        scale: int = 256, leaf: int = 512, part_rows: int = 65536) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id and both scores, for the rows (vec_id, label, embedding) that ``is_anchor`` marks.

    An anchor's positives are the ``positives`` best-scoring other rows of its label.  Negatives
    have another label and ``low`` to ``high`` percent of the positive's score; ties go to the smaller id.
    """
    spark = rows.sparkSession
    folder, parts = run_dir(spark, "negatives"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    whole_vectors(rows, scale).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    parts = max(parts, -(-vectors.count() // part_rows))
    pack(vectors, parts, leaf).write.parquet(f"{folder}/leaves")
    leaves, anchors = spark.read.parquet(f"{folder}/leaves"), vectors.where(is_anchor)
    parts = 1 + (leaves.agg(F.max("part")).first()[0] or 0)

    near = _first(_search(leaves, anchors.withColumn("windows", F.lit(None).cast(WINDOWS)), parts, True, positives), ["anchor_id"], positives)
    window = F.struct(F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"),
                      F.ceil(F.col("score") * low / 100).alias("low"), F.floor(F.col("score") * high / 100).alias("high"))
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("windows"))
    far = _search(leaves, anchors.join(windows, "vec_id"), parts, False, negatives)
    return _first(far, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
