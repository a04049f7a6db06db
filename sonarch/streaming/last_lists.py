"""The last chart list of every playlist, kept as state of a stream."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sonarch.functions import is_valid_json
from sonarch.schemas import PLAYLIST_DOC

LAST_LIST = "snapshot_id bigint, track_ids array<string>, ranks array<int>"
PAIRS = (
    "playlist_id string, snapshot_id bigint, track_ids array<string>, ranks array<int>, "
    "first boolean, old_track_ids array<string>, old_ranks array<int>"
)


def _pair_up(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Each newer snapshot of a playlist, in order, with the list before it; the last one becomes the state."""
    last, pairs = state.get if state.exists else None, []
    for snapshot_id, track_ids, ranks in pd.concat(batches)[["snapshot_id", "track_ids", "ranks"]].sort_values("snapshot_id").itertuples(index=False):
        if last is None or snapshot_id > last[0]:
            new = (int(snapshot_id), list(track_ids), [int(r) for r in ranks])
            pairs.append((key[0], *new, last is None, *(last[1:] if last else ([], []))))
            last = new
    state.update(last)
    yield pd.DataFrame(pairs, columns=["playlist_id", "snapshot_id", "track_ids", "ranks", "first", "old_track_ids", "old_ranks"])


def with_list_before(docs: DataFrame) -> DataFrame:
    """Every valid snapshot of a stream with the ranked list that its playlist had before it.

    State is one list per playlist, however many documents land.  A task holds the
    lists, not the bodies, of one playlist's snapshots in a micro-batch.
    Repeated and late landings give no row.  ``first`` marks a playlist's first
    snapshot, which has no list before it.
    """
    items = F.from_json("body", PLAYLIST_DOC).getField("tracks").getField("items").getField("track")
    placed = F.transform(items, lambda track, i: F.struct(track.getField("id").alias("id"), (i + 1).alias("rank"), track.isNotNull().alias("there")))
    listed = docs.filter(is_valid_json("body")).select("playlist_id", "snapshot_id", F.filter(placed, lambda x: x.getField("there")).alias("list"))
    empty = F.array()
    lists = listed.select(
        "playlist_id", "snapshot_id", F.coalesce(F.col("list.id"), empty.cast("array<string>")).alias("track_ids"),
        F.coalesce(F.col("list.rank"), empty.cast("array<int>")).alias("ranks"))
    return lists.groupBy("playlist_id").applyInPandasWithState(_pair_up, PAIRS, LAST_LIST, "append", GroupStateTimeout.NoTimeout)
