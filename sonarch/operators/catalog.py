"""Catalog export: validation, summaries, deduplication, row ids and lookups."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonarch.functions import finite
from sonarch.operators.ordering import top_k, with_ordinal
from sonarch.schemas import AUDIO_FEATURES, CATALOG_COLUMNS, DEDUPE_KEY, FEATURE_INPUTS

NUMERIC_COLUMNS = ["popularity", "year"] + AUDIO_FEATURES


def _any_null(cols: list[str]):
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def validated_lines(catalog: DataFrame) -> DataFrame:
    """Lines usable for feature work: none of popularity, year and the 13 audio features is null."""
    return catalog.filter(~_any_null(FEATURE_INPUTS)).select(*CATALOG_COLUMNS)


def quarantined_lines(catalog: DataFrame) -> DataFrame:
    """Lines that are not usable, with the names of their null columns."""
    names = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in FEATURE_INPUTS]))
    return catalog.filter(_any_null(FEATURE_INPUTS)).withColumn("null_columns", names)


def _histogram(df: DataFrame, columns: list[str], ranges: list[tuple[int, float, float]], cells: int) -> list:
    """Rows of (range, cell, n, low, high) for the values of each column range, cut into ``cells`` of equal width.

    ``low`` and ``high`` are the least and greatest value that a cell holds.
    """
    parts = [[] for _ in columns]
    for at, (column, low, high) in enumerate(ranges):
        x = F.col(columns[column]).cast("double")
        # halves keep the width finite for values near the ends of the double range
        share = (x / 2 - low / 2) / (high / 2 - low / 2) if high / 2 > low / 2 else F.when(x > low, 1.0).otherwise(0.0)
        cell = F.least(F.floor(share * cells), F.lit(cells - 1)).cast("int")
        parts[column].append(F.when(x.between(low, high), F.struct(F.lit(at).alias("range"), cell.alias("cell"), x.alias("x"))))
    counted = df.select(F.inline(F.array_compact(F.array(*[p for each in parts for p in each]))))
    return counted.groupBy("range", "cell").agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("low"), F.max("x").alias("high")).collect()


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float], cells: int = 256) -> dict:
    """Exact quantiles by linear interpolation at position p (n - 1) of the sorted values.

    No value is ever sorted.  A histogram tells which cell holds each wanted
    position; the next pass cuts only these cells up again, until each holds a
    single distinct value.  A pass shuffles at most ``cells`` rows per task and
    range, and the least and greatest value of a range always part, so it ends;
    two to four passes are usual, more where values differ by many orders of magnitude.
    NaN counts as greater than any number.  Returns ``{column: [q...]}``.
    """
    x = {c: F.col(c).cast("double") for c in columns}
    finite_x = {c: finite(c) for c in columns}
    inf = F.lit(float("inf"))
    first = df.agg(*[f.alias(f"{name}_{i}") for i, c in enumerate(columns) for name, f in (
        ("n", F.count(finite_x[c])), ("low", F.min(finite_x[c])), ("high", F.max(finite_x[c])), ("below", F.count_if(x[c] == -inf)),
        ("above", F.count_if(x[c] == inf)), ("nan", F.count_if(F.isnan(x[c]))))]).first()
    found, open_cells = {}, {}
    sizes = [sum(first[f"{name}_{i}"] for name in ("below", "n", "above", "nan")) for i in range(len(columns))]

    def place(column: int, wanted: list[int], start: int, held: list[tuple[float, float, int]]) -> None:
        """Find each wanted position among cells that follow one another from position ``start``."""
        for low, high, n in held:
            here = [at for at in wanted if start <= at < start + n]
            if low == high or low != low:
                found.update({(column, at): low for at in here})
            elif here:
                open_cells[column, low, high] = (here, start)
            start += n

    for i, n in enumerate(sizes):
        wanted = sorted({at for p in probs for at in (math.floor(p * (n - 1)), math.ceil(p * (n - 1)))}) if n else []
        ends = float("inf"), float("nan")
        place(i, wanted, 0, [(-ends[0], -ends[0], first[f"below_{i}"]), (first[f"low_{i}"], first[f"high_{i}"], first[f"n_{i}"]),
                             (ends[0], ends[0], first[f"above_{i}"]), (ends[1], ends[1], first[f"nan_{i}"])])
    while open_cells:
        ranges, open_cells = list(open_cells.items()), {}
        cut = _histogram(df, columns, [key for key, _ in ranges], cells)
        for at, ((column, _, _), (wanted, start)) in enumerate(ranges):
            place(column, wanted, start, [(r.low, r.high, r.n) for r in sorted(cut, key=lambda r: r.cell) if r.range == at])

    def quantile(i: int, p: float):
        if not sizes[i]:
            return None
        at = p * (sizes[i] - 1)
        low, high = found[i, math.floor(at)], found[i, math.ceil(at)]
        return low if low == high else low + (high - low) * (at - math.floor(at))

    return {c: [quantile(i, p) for p in probs] for i, c in enumerate(columns)}


def describe_numeric(catalog: DataFrame, columns: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """count, mean, sample deviation, min, interpolated quartiles and max per column.

    Moments come from one aggregation pass (partial aggregation on every
    task); the quartiles from ever finer histograms (``exact_quantiles``), so
    nothing is sorted.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    quart = exact_quantiles(catalog, columns, [0.25, 0.5, 0.75])
    wide = catalog.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__n").cast("bigint").alias("n"),
                F.col(f"{c}__mean").alias("mean"),
                F.when(F.col(f"{c}__n") >= 2, F.col(f"{c}__std")).alias("std"),
                F.col(f"{c}__min").alias("min"),
                F.lit(quart[c][0]).cast("double").alias("q25"),
                F.lit(quart[c][1]).cast("double").alias("q50"),
                F.lit(quart[c][2]).cast("double").alias("q75"),
                F.col(f"{c}__max").alias("max"),
            )
            for c in columns
        ]
    )
    return wide.select(F.inline(rows))


def quartiles_approx(catalog: DataFrame, columns: list[str] = NUMERIC_COLUMNS, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (exact data values, rank error about n / accuracy) in one pass."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q")]
    wide = catalog.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__n").cast("bigint").alias("n"),
                F.get(F.col(f"{c}__q"), 0).alias("q25"),
                F.get(F.col(f"{c}__q"), 1).alias("q50"),
                F.get(F.col(f"{c}__q"), 2).alias("q75"),
            )
            for c in columns
        ]
    )
    return wide.select(F.inline(rows))


def first_track_per_artist(catalog: DataFrame) -> DataFrame:
    """The first line (lowest src_order) of each exact artist name; null names form one group."""
    return catalog.groupBy("artist_name").agg(
        F.min_by("track_id", "src_order").alias("track_id"), F.min("src_order").alias("src_order")
    )


def dedupe_by_features(valid: DataFrame) -> DataFrame:
    """Keep the first line (lowest src_order) per popularity, year, genre and 13 audio features.

    ``dropDuplicates`` would keep an arbitrary line; ``min_by`` over a struct
    keeps the first one and still aggregates partially on every task.
    """
    others = [c for c in CATALOG_COLUMNS if c not in DEDUPE_KEY]
    first = valid.groupBy(*DEDUPE_KEY).agg(
        F.min_by(F.struct(*others), "src_order").alias("_first")
    )
    return first.select(*[F.col(f"_first.{c}") if c in others else F.col(c) for c in CATALOG_COLUMNS])


def dense_row_ids(deduped: DataFrame) -> DataFrame:
    """unique_id 0..n-1 in src_order order, plus every catalog column."""
    return with_ordinal(deduped, ["src_order"], "unique_id")


def search_artist(catalog: DataFrame, pattern: str) -> DataFrame:
    """Lines whose artist name contains a match of a regular expression, ignoring case."""
    return catalog.filter(F.col("artist_name").rlike("(?iu)" + pattern)).select(*CATALOG_COLUMNS)


def first_line_per_track(catalog: DataFrame) -> DataFrame:
    """For each exact track_id, its line with the lowest src_order."""
    others = [c for c in CATALOG_COLUMNS if c != "track_id"]
    first = catalog.groupBy("track_id").agg(F.min_by(F.struct(*others), "src_order").alias("_f"))
    return first.select("track_id", *[F.col(f"_f.{c}").alias(c) for c in others])


def lines_for_track_list(catalog: DataFrame, id_list: DataFrame) -> DataFrame:
    """Join an ordered ``(position, track_id)`` list to each id's first line, keeping list order."""
    first = first_line_per_track(catalog).select("track_id", "src_order", "track_name", "artist_name", "popularity")
    return id_list.join(first, "track_id", "left").select(
        F.col("position").cast("int"), "track_id", "src_order", "track_name", "artist_name", "popularity"
    )


def top_popular_tracks(catalog: DataFrame, k: int) -> DataFrame:
    """The k most popular distinct tracks (first line per id), ties by track_id."""
    first = first_line_per_track(catalog.filter(F.col("popularity").isNotNull()))
    ranked = top_k(first, k, [F.col("popularity").desc(), F.col("track_id").asc()])
    return ranked.select("rank", "track_id", "track_name", "artist_name", "popularity")
