"""Dense ordinals and top-k in source order without a single-partition window."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sonarch.session import checkpointed

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)


# Buckets are dealt to tasks by hash, so there must be many small ones for all tasks to get about as much.
ROWS_PER_BUCKET = 50_000


def with_ordinal(df: DataFrame, order_cols: list[str], out_col: str = "ordinal", start: int = 0) -> DataFrame:
    """Number rows ``start .. start + n - 1`` by ``order_cols`` (ascending, unique).

    A global ``row_number()`` would pull every row into one task.  A single
    numeric key is cut into buckets at approximate quantiles; other keys are
    range-partitioned and checkpointed.
    """
    if len(order_cols) == 1 and isinstance(df.schema[order_cols[0]].dataType, NUMERIC_TYPES):
        return _ordinal_by_buckets(df, order_cols[0], out_col, start)
    return _ordinal_by_range_partitions(df, order_cols, out_col, start)


def _ordinal_by_buckets(df: DataFrame, col: str, out_col: str, start: int) -> DataFrame:
    """Buckets bounded by approximate quantiles (fixed values once computed), a
    ``row_number`` within each bucket, and bucket offsets from a tiny count table.
    """
    buckets = 2 + df.count() // ROWS_PER_BUCKET
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(df.approxQuantile(col, probs, 1.0 / (4 * buckets)))) or [0.0]
    splits = [float("-inf")] + [float(b) for b in bounds] + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="_key", outputCol="_bk").transform(
        df.withColumn("_key", F.col(col).cast("double"))
    ).drop("_key")
    counts = bucketed.groupBy("_bk").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bk", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    rank = F.row_number().over(Window.partitionBy("_bk").orderBy(col))
    return (
        bucketed.join(F.broadcast(offsets), "_bk")
        .withColumn(out_col, (F.col("_offset") + rank - 1 + F.lit(start)).cast("bigint"))
        .drop("_bk", "_offset")
    )


def _ordinal_by_range_partitions(df: DataFrame, order_cols: list[str], out_col: str, start: int) -> DataFrame:
    """Range-partitioned sort; each row's position inside its partition comes from
    ``monotonically_increasing_id`` and partition offsets from a tiny count.
    The sorted rows are checkpointed so that both uses see the same partitioning.
    """
    sorted_df = checkpointed(
        df.orderBy(*order_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.spark_partition_id())
    )
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset")
    )
    return (
        sorted_df.join(F.broadcast(offsets), "_pid")
        .withColumn(out_col, (F.col("_offset") + F.col("_mid") - F.col("_first") + F.lit(start)).cast("bigint"))
        .drop("_pid", "_mid", "_first", "_offset")
    )


def running_sums(df: DataFrame, group: str, order: str, sums: list[str]) -> DataFrame:
    """``df`` with each column of ``sums`` replaced by its running total within the group, in ascending ``order``.

    ``order`` is unique within a group.  Range partitions add up their own rows
    and are then moved up by the totals of those before them, so a group of any
    size is spread over many tasks.
    """
    placed = checkpointed(df.orderBy(group, order).withColumn("_part", F.spark_partition_id()))
    parts = placed.groupBy(group, "_part").agg(*[F.sum(c).alias(c) for c in sums])
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(group, "_part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_before_{c}") for c in sums])
    within = Window.partitionBy(group, "_part").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        placed.withColumns({c: F.sum(c).over(within) for c in sums})
        .join(F.broadcast(offsets), [group, "_part"])
        .withColumns({c: F.col(c) + F.col(f"_before_{c}") for c in sums})
        .select(*df.columns)
    )


def top_k(df: DataFrame, k: int, order: list, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: every task keeps
    only its own k best rows, so at most k rows per task are shuffled.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(w).cast("int"))
