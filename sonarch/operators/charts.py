"""Chart movement between ranked snapshots of a playlist.

A snapshot's list is its flat rows ``(track_id, track_rank)``.  Its old
list is the list of the previous valid snapshot of the same playlist by
landing order, or for the first snapshot the stored chart's ranked items.
The diff is one full outer join on ``(snapshot_id, track_id)``: matched
pairs are labelled by rank movement (duplicates multiply), unmatched old rows
are tracks that left, unmatched new rows are entrants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonarch.functions import is_valid_json, rank_status
from sonarch.operators.ingest import landed_once, playlist_rows, with_valid_body
from sonarch.operators.ordering import with_ordinal
from sonarch.schemas import CHART_DOC


def stored_chart_items(chart_store: DataFrame) -> DataFrame:
    """One row per item of each stored chart document, with its 1-based position."""
    valid = chart_store.filter(is_valid_json("body"))
    items = valid.select(
        "playlist_id", F.posexplode(F.from_json("body", CHART_DOC).getField("items")).alias("pos", "item")
    )
    return items.select(
        "playlist_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("item.track_id").alias("track_id"),
        F.col("item.track_rank").alias("track_rank"),
        F.col("item.status").alias("status"),
    )


def valid_snapshots(docs: DataFrame) -> DataFrame:
    """Distinct snapshots with a valid body."""
    return landed_once(with_valid_body(docs).select("playlist_id", "snapshot_id", "fetched_at"), "snapshot_id")


def with_previous(snaps: DataFrame) -> DataFrame:
    """Each snapshot with the one landed just before it in its playlist (``prev_snapshot_id``).

    All snapshots are numbered by playlist and landing order in one range-partitioned
    sort; the one before has the number before.  A playlist fetched very often is
    thus spread over many tasks.
    """
    placed = with_ordinal(snaps, ["playlist_id", "snapshot_id"], "place")
    before = placed.select(
        (F.col("place") + 1).alias("place"), F.col("playlist_id").alias("prev_playlist_id"), F.col("snapshot_id").alias("prev_snapshot_id")
    )
    same = F.col("playlist_id").eqNullSafe(F.col("prev_playlist_id"))
    return placed.join(before, "place", "left").select(*snaps.columns, F.when(same, F.col("prev_snapshot_id")).alias("prev_snapshot_id"))


def snapshot_lists(docs: DataFrame) -> DataFrame:
    return playlist_rows(docs).select("playlist_id", "snapshot_id", "track_id", "track_rank")


def old_lists(snaps: DataFrame, lists: DataFrame, stored_items: DataFrame) -> DataFrame:
    """Old rows ``(playlist_id, snapshot_id, track_id, old_rank)`` for every snapshot that has one."""
    prev = snaps.filter(F.col("prev_snapshot_id").isNotNull()).select("snapshot_id", "prev_snapshot_id")
    from_prev = lists.select(
        "playlist_id", F.col("snapshot_id").alias("prev_snapshot_id"), "track_id", F.col("track_rank").alias("old_rank")
    ).join(prev, "prev_snapshot_id").drop("prev_snapshot_id")
    firsts = snaps.filter(F.col("prev_snapshot_id").isNull()).select("playlist_id", "snapshot_id")
    from_store = stored_items.filter(F.col("track_rank").isNotNull()).select(
        "playlist_id", "track_id", F.col("track_rank").alias("old_rank")
    ).join(firsts, "playlist_id")
    return from_prev.unionByName(from_store)


def diff(snaps: DataFrame, lists: DataFrame, olds: DataFrame, labels: str = "rank") -> DataFrame:
    """Label every row of each snapshot against its old list."""
    new = lists.select("snapshot_id", "track_id", F.col("track_rank").alias("new_rank"))
    old = olds.select("snapshot_id", "track_id", "old_rank")
    has_old = olds.select("snapshot_id").distinct().withColumn("_has_old", F.lit(True))
    joined = new.join(old, ["snapshot_id", "track_id"], "full_outer")
    labelled = joined.join(snaps.select("snapshot_id", "playlist_id"), "snapshot_id").join(
        has_old, "snapshot_id", "left"
    )
    status = F.when(F.col("_has_old").isNull(), F.lit("still")).otherwise(
        rank_status(F.col("new_rank"), F.col("old_rank"), labels)
    )
    return labelled.select(
        "playlist_id", "snapshot_id", "track_id", F.col("new_rank").cast("int").alias("track_rank"), status.alias("status")
    )


def all_snapshot_diffs(docs: DataFrame, chart_store: DataFrame, labels: str = "rank") -> DataFrame:
    snaps = with_previous(valid_snapshots(docs))
    lists = snapshot_lists(docs)
    olds = old_lists(snaps, lists, stored_chart_items(chart_store))
    return diff(snaps, lists, olds, labels)


def first_snapshot_diffs(docs: DataFrame, chart_store: DataFrame, labels: str = "rank") -> DataFrame:
    """Each playlist's first valid snapshot against its stored chart."""
    firsts = valid_snapshots(docs).groupBy("playlist_id").agg(F.min("snapshot_id").alias("snapshot_id"))
    snaps = firsts.withColumn("prev_snapshot_id", F.lit(None).cast("long"))
    lists = snapshot_lists(docs).join(snaps.select("snapshot_id"), "snapshot_id")
    olds = old_lists(snaps, lists, stored_chart_items(chart_store))
    return diff(snaps, lists, olds, labels)


def new_entries(docs: DataFrame, chart_store: DataFrame) -> DataFrame:
    """Tracks present in a snapshot and absent from its old list, with their best rank."""
    snaps = with_previous(valid_snapshots(docs))
    lists = snapshot_lists(docs)
    olds = old_lists(snaps, lists, stored_chart_items(chart_store))
    with_old = olds.select("snapshot_id").distinct()
    entrants = lists.join(with_old, "snapshot_id").join(
        olds.select("snapshot_id", "track_id"), ["snapshot_id", "track_id"], "left_anti"
    )
    return entrants.groupBy("playlist_id", "snapshot_id", "track_id").agg(
        F.min("track_rank").cast("int").alias("first_rank")
    )


def status_counts(docs: DataFrame, chart_store: DataFrame) -> DataFrame:
    """Counts of up, down, still, new and departed rows per snapshot (rank-number labels)."""
    rows = all_snapshot_diffs(docs, chart_store, "rank")

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    counts = rows.groupBy("snapshot_id").agg(
        n(F.col("status") == "up").alias("n_up"),
        n(F.col("status") == "down").alias("n_down"),
        n(F.col("status") == "still").alias("n_still"),
        n(F.col("status") == "new").alias("n_new"),
        n((F.col("status") == "new") & F.col("track_rank").isNull()).alias("n_left"),
    )
    snaps = valid_snapshots(docs).select("playlist_id", "snapshot_id", "fetched_at")
    return snaps.join(counts, "snapshot_id").select(
        "playlist_id", "snapshot_id", "fetched_at", "n_up", "n_down", "n_still", "n_new", "n_left"
    )


def track_history(docs: DataFrame, chart_store: DataFrame) -> DataFrame:
    """Per playlist and track, its ranks and labels over all snapshots, ascending by snapshot.

    A track listed more than once in a chart counts at its best rank.  One row
    holds at most one element per snapshot of its playlist.
    """
    snaps = with_previous(valid_snapshots(docs))
    lists = snapshot_lists(docs).filter(F.col("track_id").isNotNull())
    stored = stored_chart_items(chart_store).filter(F.col("track_id").isNotNull())
    best = lists.groupBy("playlist_id", "snapshot_id", "track_id").agg(F.min("track_rank").alias("track_rank"))
    olds = old_lists(snaps, best, stored).groupBy("snapshot_id", "track_id").agg(F.min("old_rank").alias("old_rank"))
    labelled = diff(snaps, best, olds).join(snaps.select("snapshot_id", "fetched_at"), "snapshot_id")
    steps = F.sort_array(F.collect_list(F.struct("snapshot_id", "fetched_at", "track_rank", "status")))
    return labelled.groupBy("playlist_id", "track_id").agg(steps.alias("steps")).select(
        "playlist_id", "track_id",
        F.col("steps.snapshot_id").alias("snapshot_ids"), F.col("steps.fetched_at").alias("fetched_ats"),
        F.col("steps.track_rank").alias("ranks"), F.col("steps.status").alias("labels"),
    )


def latest_charts(docs: DataFrame, chart_store: DataFrame) -> DataFrame:
    """The chart each playlist holds after all snapshots: the diff of its last valid snapshot.

    Playlists without a valid snapshot keep their stored items (snapshot_id null).
    """
    diffs = all_snapshot_diffs(docs, chart_store, "rank")
    snaps = valid_snapshots(docs)
    last = snaps.groupBy("playlist_id").agg(F.max("snapshot_id").alias("snapshot_id"))
    latest = diffs.join(last.select("snapshot_id"), "snapshot_id").select(
        "playlist_id", "snapshot_id", "track_id", "track_rank", "status"
    )
    kept = stored_chart_items(chart_store).join(last.select("playlist_id"), "playlist_id", "left_anti").select(
        "playlist_id", F.lit(None).cast("bigint").alias("snapshot_id"), "track_id", "track_rank", "status"
    )
    return latest.unionByName(kept)


def with_details(chart: DataFrame, track_store: DataFrame, artist_store: DataFrame) -> DataFrame:
    """Chart rows with track and artist details; missing matches give nulls."""
    tracks = track_store.select("track_id", "track_name", "track_popularity", "track_preview_url", "artist_id")
    artists = artist_store.select("artist_id", "artist_name")
    return chart.join(tracks, "track_id", "left").join(artists, "artist_id", "left").select(
        "playlist_id", "track_id", "track_rank", "status", "track_name", "track_popularity",
        "track_preview_url", "artist_id", "artist_name",
    )
