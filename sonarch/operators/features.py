"""Feature engineering: year codes, scaling, one-hot genres and the features table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sonarch.operators.ordering import with_ordinal
from sonarch.schemas import SCALED_FEATURES


def year_codes(rows: DataFrame) -> DataFrame:
    """Each distinct year, its position among the sorted distinct years, and its row count.

    The window runs over the distinct years only, a table of a few rows.
    """
    years = rows.groupBy("year").agg(F.count(F.lit(1)).alias("n_rows"))
    return years.withColumn(
        "year_code", (F.dense_rank().over(Window.orderBy("year")) - 1).cast("int")
    ).select("year", "year_code", "n_rows")


def encode_inputs(rows: DataFrame) -> DataFrame:
    """Replace year by its code (``year_encoded``) and shift key by one."""
    codes = year_codes(rows).select("year", F.col("year_code").alias("year_encoded"))
    return rows.join(codes, "year").withColumn("key", F.col("key") + 1)


def standardize(df: DataFrame, cols: list[str] = SCALED_FEATURES) -> DataFrame:
    """(x - mean) / population deviation per column; 0 where the deviation is 0."""
    stats = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols],
    ).first()
    exprs = {}
    for c in cols:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        x = F.col(c).cast("double")
        exprs[c] = F.lit(0.0) if not sd else (x - F.lit(mean)) / F.lit(sd)
    return df.withColumns(exprs)


def column_ranges(df: DataFrame, cols: list[str] = SCALED_FEATURES) -> dict[str, tuple[float | None, float | None]]:
    """Smallest and largest value of each column."""
    stats = df.agg(
        *[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in cols],
        *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in cols],
    ).first()
    return {c: (stats[f"lo_{c}"], stats[f"hi_{c}"]) for c in cols}


def minmax_scale(df: DataFrame, cols: list[str] = SCALED_FEATURES) -> DataFrame:
    """(x - min) / (max - min) per column; 0 where the column is constant."""
    return scale_to_ranges(df, column_ranges(df, cols))


def scale_to_ranges(df: DataFrame, ranges: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """Columns scaled so that each given range becomes [0, 1]; values outside it are not clipped."""
    exprs = {}
    for c, (lo, hi) in ranges.items():
        x = F.col(c).cast("double")
        if lo is None or hi is None or hi == lo:
            exprs[c] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            exprs[c] = (x - F.lit(lo)) / F.lit(hi - lo)
    return df.withColumns(exprs)


def genre_positions(rows: DataFrame) -> DataFrame:
    """Distinct non-null genres with their position (from 0) in code-point order."""
    genres = rows.filter(F.col("genre").isNotNull()).select("genre").distinct()
    return with_ordinal(genres, ["genre"], "genre_position")


def one_hot(rows: DataFrame, positions: DataFrame, n_genres: int) -> DataFrame:
    """``genre_vector``: one 0/1 element per listed genre; a null genre gives all zeros."""
    all_positions = F.sequence(F.lit(0), F.lit(n_genres - 1)) if n_genres else F.array().cast("array<int>")
    known = rows.join(positions, "genre", "left").withColumn("genre_position", F.coalesce("genre_position", F.lit(-1)))
    return known.withColumn(
        "genre_vector", F.transform(all_positions, lambda i: (i == F.col("genre_position")).cast("int"))
    ).drop("genre_position")


FEATURE_COLUMNS = ["unique_id", "artist_name", "track_name", "track_id"] + SCALED_FEATURES + ["genre"]


def features_table(numbered: DataFrame) -> DataFrame:
    """The features table from numbered, deduplicated lines.

    Standardising before min-max scaling does not change the min-max result,
    so the 15 columns are min-max scaled directly.
    """
    encoded = encode_inputs(numbered)
    scaled = minmax_scale(encoded, SCALED_FEATURES)
    return scaled.select(*FEATURE_COLUMNS)

