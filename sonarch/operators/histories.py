"""What successive fetches say about tracks and artists beyond the latest value that a store keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonarch.operators.ingest import playlist_rows, primary_artist_rows, track_entries
from sonarch.operators.ordering import with_ordinal
from sonarch.session import checkpointed


def popularity_history(docs: DataFrame, lookups: DataFrame, store: DataFrame) -> DataFrame:
    """The periods over which each track's popularity stayed the same.

    Of a track's observations at one time, lookups count before playlists and
    playlists before the store, then the latest document and the first position.
    Observations are numbered by track and time in one range-partitioned sort,
    and a period ends where the next one starts; no task needs a whole track.
    """
    def seen(df: DataFrame, at: str, source: int, document, position) -> DataFrame:
        place = F.struct(F.lit(source).alias("source"), document.cast("bigint").alias("document"), (-position).alias("first"))
        return df.select("track_id", F.col("track_popularity").alias("popularity"), F.col(at).alias("at"), place.alias("place"))

    rows = (
        seen(track_entries(lookups), "fetched_at", 2, F.col("response_id"), F.col("position"))
        .unionByName(seen(playlist_rows(docs), "fetched_at", 1, F.col("snapshot_id"), F.col("track_rank")))
        .unionByName(seen(store, "updated_at", 0, F.lit(0), F.lit(0)))
    ).filter(F.col("track_id").isNotNull() & F.col("popularity").isNotNull())
    times = rows.groupBy("track_id", "at").agg(F.max_by("popularity", "place").alias("popularity"))
    placed = with_ordinal(times, ["track_id", "at"], "place")
    before = placed.select((F.col("place") + 1).alias("place"), F.struct("track_id", "popularity").alias("before"))
    starts = checkpointed(placed.join(before, "place", "left").filter(~F.struct("track_id", "popularity").eqNullSafe(F.col("before"))).drop("before"))
    periods = with_ordinal(starts, ["place"], "period")
    following = periods.select((F.col("period") - 1).alias("period"), F.struct("track_id", "at", "place").alias("next"))
    # the observations up to the next period, of whichever track, are this one's
    end = F.coalesce(F.col("next.place"), F.lit(placed.count()))
    return periods.join(following, "period", "left").select(
        "track_id", "popularity", F.col("at").alias("valid_from"),
        F.when(F.col("next.track_id") == F.col("track_id"), F.col("next.at")).alias("valid_to"),
        (end - F.col("place")).cast("bigint").alias("n_observations"),
    )


def track_artist_links(docs: DataFrame, lookups: DataFrame, store: DataFrame) -> DataFrame:
    """Distinct pairs of a track and its first artist, from lookups, playlists and the tracks store."""
    pairs = [df.select("track_id", "artist_id") for df in (primary_artist_rows(lookups), playlist_rows(docs), store)]
    return pairs[0].unionByName(pairs[1]).unionByName(pairs[2]).dropna().distinct()


def artist_directory(catalog: DataFrame, links: DataFrame, artists: DataFrame) -> DataFrame:
    """For every artist name of the catalog, the artist id behind most of its tracks, with that artist's details.

    Names compare exactly.  Ties go to the lowest id.  A name without any linked
    track gets the first of its tracks to look up instead.
    """
    tracks = catalog.filter(F.col("artist_name").isNotNull()).groupBy("artist_name", "track_id").agg(F.min("src_order").alias("src_order"))
    lowest = links.groupBy("track_id").agg(F.min("artist_id").alias("lowest"))
    # a track with several artists votes for each of them, but counts once
    votes = links.join(lowest, "track_id").select("track_id", "artist_id", (F.col("artist_id") == F.col("lowest")).cast("int").alias("once"))
    counted = tracks.join(votes, "track_id", "left").groupBy("artist_name", "artist_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("once", F.lit(1))).alias("tracks"), F.min(F.struct("src_order", "track_id")).alias("first"))
    linked = F.col("artist_id").isNotNull()
    names = counted.groupBy("artist_name").agg(
        F.sum("tracks").alias("n_tracks"), F.sum(F.when(linked, F.col("tracks")).otherwise(0)).alias("n_linked"),
        F.min(F.when(linked, F.struct((-F.col("n")).alias("votes"), "artist_id"))).getField("artist_id").alias("artist_id"),
        F.min("first").getField("track_id").alias("first_track_id"))
    details = ["artist_popularity", "artist_followers", "artist_url"]
    return names.join(artists.select("artist_id", *details), "artist_id", "left").select(
        "artist_name", "n_tracks", "n_linked", "artist_id", *details,
        F.when(F.col("artist_id").isNull(), F.col("first_track_id")).alias("lookup_track_id"))
