"""Jobs over the catalog export: validation, summaries, deduplication, ids, lookups, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sonarch.operators import catalog as cat
from sonarch.operators import drift
from sonarch.operators import features as feat
from sonarch.operators import sampling
from sonarch.operators.ingest import latest_audio_features
from sonarch.operators.ordering import with_ordinal
from sonarch.session import work_dir
from sonarch.sources.tables import read_catalog, read_lookups

SAMPLE_SEED = 44


def catalog_validated_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog lines usable for feature work (no null popularity, year or audio feature)."""
    return cat.validated_lines(read_catalog(spark, data_dir))


def catalog_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog lines set aside, with the names of their null columns."""
    return cat.quarantined_lines(read_catalog(spark, data_dir))


def catalog_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per numeric column."""
    return cat.describe_numeric(read_catalog(spark, data_dir))


def catalog_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles per numeric column in one pass over the catalog."""
    return cat.quartiles_approx(read_catalog(spark, data_dir))


def first_track_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first track of each exact artist name, in file order."""
    return cat.first_track_per_artist(read_catalog(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.dedupe_by_features(cat.validated_lines(read_catalog(spark, data_dir)))


def dedupe_by_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines, first per popularity, year, genre and 13 audio features."""
    return deduplicated_lines(spark, data_dir)


def numbered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated lines with unique_id 0..n-1 in file order (all catalog columns kept).

    Numbering, year codes and scaling statistics each read these lines, so
    they are checkpointed to the shared work folder once instead of repeating
    the de-duplication shuffle (and nothing stays cached in executor memory).
    """
    work_dir(spark)
    return cat.dense_row_ids(deduplicated_lines(spark, data_dir).checkpoint(eager=True))


def dense_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """unique_id, src_order and track_id of every deduplicated line."""
    return numbered_lines(spark, data_dir).select("unique_id", "src_order", "track_id")


def search_artist_lines(spark: SparkSession, data_dir: str, pattern: str = "various") -> DataFrame:
    """Lines whose artist name contains the pattern, ignoring case."""
    return cat.search_artist(read_catalog(spark, data_dir), pattern)


def first_line_for_tracks(spark: SparkSession, data_dir: str, track_ids: list[str] | None = None) -> DataFrame:
    """First line of each listed track id, in list order; default list: every id ascending."""
    catalog = read_catalog(spark, data_dir)
    if track_ids is None:
        ids = catalog.select("track_id").filter(F.col("track_id").isNotNull()).distinct()
        id_list = with_ordinal(ids, ["track_id"], "position", start=1)
    else:
        id_list = spark.createDataFrame(
            [(i + 1, t) for i, t in enumerate(track_ids)], "position bigint, track_id string"
        )
    return cat.lines_for_track_list(catalog, id_list)


def top_popular_tracks(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The k most popular distinct tracks."""
    return cat.top_popular_tracks(read_catalog(spark, data_dir), k)


def catalog_half_sample(spark: SparkSession, data_dir: str, fraction: float = 0.5, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly half of the numbered lines, seeded, without replacement."""
    rows = dense_row_ids(spark, data_dir)
    return sampling.exact_fraction_sample(rows, "unique_id", fraction, seed).select("unique_id", "src_order")


def catalog_sample_approx(spark: SparkSession, data_dir: str, fraction: float = 0.5, seed: int = SAMPLE_SEED) -> DataFrame:
    """About half of the numbered lines, each kept independently."""
    rows = dense_row_ids(spark, data_dir)
    return sampling.bernoulli_sample(rows, "unique_id", fraction, seed).select("unique_id", "src_order")


def year_label_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each release year's position among the sorted distinct years."""
    return feat.year_codes(numbered_lines(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """15 numeric columns at zero mean and unit population deviation."""
    enc = feat.encode_inputs(numbered_lines(spark, data_dir))
    return feat.standardize(enc).select("unique_id", *feat.SCALED_FEATURES)


def minmax_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """15 numeric columns scaled to [0, 1] by column minimum and maximum."""
    enc = feat.encode_inputs(numbered_lines(spark, data_dir))
    return feat.minmax_scale(enc).select("unique_id", *feat.SCALED_FEATURES)


def genre_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 indicator per genre for every numbered line."""
    rows = numbered_lines(spark, data_dir)
    genres = feat.genre_positions(rows)
    return feat.one_hot(rows, genres, genres.count()).select("unique_id", "genre", "genre_vector")


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features table: numbered lines with 15 columns scaled to [0, 1]."""
    return feat.features_table(numbered_lines(spark, data_dir))


def gather_popularity_by_ids(spark: SparkSession, data_dir: str, unique_ids: list[int] | None = None) -> DataFrame:
    """Scaled popularity of listed row ids in list order; default: every id, descending."""
    features = prepare_features(spark, data_dir).select("unique_id", "track_id", "popularity")
    if unique_ids is None:
        ids = features.select("unique_id")
        id_list = with_ordinal(ids.withColumn("_neg", -F.col("unique_id")), ["_neg"], "position", start=1).drop("_neg")
    else:
        id_list = spark.createDataFrame(
            [(i + 1, u) for i, u in enumerate(unique_ids)], "position bigint, unique_id bigint"
        )
    return id_list.join(features, "unique_id", "left").select(
        F.col("position").cast("bigint"), "unique_id", "track_id", "popularity"
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far newly looked-up tracks depart, per audio feature, from the catalog lines that models are fitted on."""
    return drift.feature_drift(deduplicated_lines(spark, data_dir), latest_audio_features(read_lookups(spark, data_dir)))
