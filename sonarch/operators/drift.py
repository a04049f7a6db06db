"""How far new rows depart from those on which scaling and components were fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonarch.functions import finite
from sonarch.operators.ordering import running_sums
from sonarch.schemas import AUDIO_FEATURES


def feature_drift(fitted: DataFrame, new: DataFrame, features: list[str] = AUDIO_FEATURES) -> DataFrame:
    """Per feature: both counts, the greatest distance of the two distribution functions, and the share of new values out of range.

    Equal values are counted before anything is sorted, so a value that fills
    most of a column is one row.  Null and non-finite values are ignored; where
    a side has no values, ``distance`` and ``outside_share`` are null.
    """
    def values(df: DataFrame, is_new: int) -> DataFrame:
        each = F.array(*[F.struct(F.lit(i).alias("feature"), finite(c).alias("value")) for i, c in enumerate(features)])
        return df.select(F.inline(each)).filter(F.col("value").isNotNull()).select(
            "feature", "value", F.lit(1 - is_new).alias("n_catalog"), F.lit(is_new).alias("n_new"))

    both = ["n_catalog", "n_new"]
    counted = values(fitted, 0).unionByName(values(new, 1)).groupBy("feature", "value").agg(*[F.sum(c).alias(c) for c in both])
    reached = running_sums(counted.withColumn("here", F.col("n_new")).withColumn("in_catalog", F.col("n_catalog") > 0), "feature", "value", both)
    known = F.when(F.col("in_catalog"), F.col("value"))
    totals = reached.groupBy("feature").agg(
        F.max("n_catalog").alias("all_catalog"), F.max("n_new").alias("all_new"), F.min(known).alias("low"), F.max(known).alias("high"))
    apart = F.abs(F.try_divide("n_catalog", "all_catalog") - F.try_divide("n_new", "all_new"))
    outside = F.when((F.col("value") < F.col("low")) | (F.col("value") > F.col("high")), F.col("here")).otherwise(0)
    measured = reached.join(F.broadcast(totals), "feature").groupBy("feature").agg(
        F.first("all_catalog").alias("n_catalog"), F.first("all_new").alias("n_new"), F.max(apart).alias("distance"), F.sum(outside).alias("outside"))
    compared = (F.col("n_catalog") > 0) & (F.col("n_new") > 0)
    names = fitted.sparkSession.createDataFrame(list(enumerate(features)), "feature int, name string")
    return names.join(measured, "feature", "left").select(
        F.col("name").alias("feature"), *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in both],
        F.when(compared, F.col("distance")).alias("distance"),
        F.when(compared, F.col("outside") / F.col("n_new")).alias("outside_share"),
    )
