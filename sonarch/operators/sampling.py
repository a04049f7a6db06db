"""Seeded, partition-independent sampling.

Every row gets ``h = portable_hash(seed, id)``, uniform on [0, 2^60).  Exact
samples keep the rows with the smallest hashes; to find the cut without a
global sort, hashes are first counted in 4,096 buckets by their top bits,
and only the one bucket that straddles the cut is ranked row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sonarch.functions import portable_hash
from sonarch.functions.columns import HASH_SPACE
from sonarch.operators.ordering import with_ordinal

_BUCKET_BITS = 12


def smallest_by_hash(df: DataFrame, id_col: str, seed, n_per_group, group_col: str | None = None) -> DataFrame:
    """Keep, per group, the ``n`` rows with the smallest seeded hash (ties by id).

    ``n_per_group`` is an int, or a column expression evaluated per group
    (for example a fraction of the group size).
    """
    g = group_col or "_g"
    base = df if group_col else df.withColumn("_g", F.lit(0))
    hashed = base.withColumn("_h", portable_hash(seed, F.col(id_col))).withColumn(
        "_b", F.shiftright(F.col("_h"), 60 - _BUCKET_BITS)
    )
    counts = hashed.groupBy(g, "_b").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    if isinstance(n_per_group, int):
        counts = counts.withColumn("_want", F.lit(n_per_group))
    else:
        counts = counts.withColumn(
            "_want", n_per_group(F.sum("_cnt").over(Window.partitionBy(g)))
        )
    counts = counts.filter(F.col("_before") < F.col("_want"))
    joined = hashed.join(counts, [g, "_b"])
    whole = joined.filter(F.col("_before") + F.col("_cnt") <= F.col("_want"))
    partial = joined.filter(F.col("_before") + F.col("_cnt") > F.col("_want"))
    rank = F.row_number().over(Window.partitionBy(g, "_b").orderBy("_h", id_col))
    partial = partial.withColumn("_r", rank).filter(F.col("_r") <= F.col("_want") - F.col("_before")).drop("_r")
    out = whole.unionByName(partial).drop("_h", "_b", "_cnt", "_before", "_want")
    return out if group_col else out.drop("_g")


def _round_half_even(x):
    return F.bround(x, 0).cast("bigint")


def exact_fraction_sample(df: DataFrame, id_col: str, fraction: float, seed) -> DataFrame:
    """Exactly round(fraction * n) rows (halves to even), every row equally likely."""
    return smallest_by_hash(df, id_col, seed, lambda n: _round_half_even(F.lit(fraction) * n))


def bernoulli_sample(df: DataFrame, id_col: str, fraction: float, seed) -> DataFrame:
    """Each row kept independently with probability ``fraction``, in one pass."""
    return df.filter(portable_hash(seed, F.col(id_col)) < F.lit(int(fraction * HASH_SPACE)))


def sample_per_group(df: DataFrame, id_col: str, group_col: str, n: int, seed) -> DataFrame:
    """min(n, size) rows per group without replacement."""
    return smallest_by_hash(df, id_col, seed, n, group_col)


def sample_with_replacement(spark: SparkSession, df: DataFrame, id_col: str, m: int, seed) -> DataFrame:
    """``m`` independent uniform draws of rows (draw_id 0..m-1); a row may repeat.

    Rows are numbered densely by id; draw i picks ordinal hash(seed, i) mod n.
    """
    numbered = with_ordinal(df, [id_col], "_ord")
    n = numbered.count()
    if n == 0:
        return numbered.limit(0).withColumn("draw_id", F.lit(None).cast("bigint")).drop("_ord")
    draws = spark.range(m).withColumnRenamed("id", "draw_id").withColumn(
        "_ord", F.pmod(portable_hash(seed, F.col("draw_id")), F.lit(n))
    )
    return draws.join(numbered, "_ord").drop("_ord")
