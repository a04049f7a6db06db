"""Nested JSON documents to flat track, artist and audio-feature rows, and keyed upserts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonarch.functions import is_valid_json, middle_image_url, release_year
from sonarch.schemas import (
    ARTIST_BATCH_DOC,
    ARTIST_COLUMNS,
    AUDIO_BATCH_DOC,
    AUDIO_FEATURES,
    ENDPOINT_ENTRIES,
    PLAYLIST_DOC,
    TRACK_BATCH_DOC,
    TRACK_COLUMNS,
)


def landed_once(df: DataFrame, id_col: str) -> DataFrame:
    """Drop repeated landings: rows equal in ``id_col`` are copies.

    Every column is shuffled, so callers first reduce a document's body to what they need.
    """
    return df.dropDuplicates([id_col])


def with_valid_body(df: DataFrame) -> DataFrame:
    return df.filter(is_valid_json("body"))


def flat_track(t: Column) -> list[Column]:
    """The eight flat track columns of a TRACK struct."""
    return [
        t.getField("id").alias("track_id"),
        t.getField("name").alias("track_name"),
        t.getField("external_urls").getField("spotify").alias("track_url"),
        t.getField("preview_url").alias("track_preview_url"),
        t.getField("popularity").alias("track_popularity"),
        middle_image_url(t.getField("album").getField("images")).alias("track_image_url"),
        release_year(t.getField("album").getField("release_date")).alias("track_release_year"),
        F.get(t.getField("artists"), 0).getField("id").alias("artist_id"),
    ]


def playlist_items(docs: DataFrame) -> DataFrame:
    """The non-null track items of each valid playlist document with their position from 0."""
    parsed = with_valid_body(docs).select(
        "snapshot_id", "playlist_id", "fetched_at",
        F.from_json("body", PLAYLIST_DOC).getField("tracks").getField("items").alias("items"),
    )
    items = landed_once(parsed, "snapshot_id").select(
        "snapshot_id", "playlist_id", "fetched_at", F.posexplode("items").alias("pos", "item")
    )
    return items.filter(F.col("item").getField("track").isNotNull())


def playlist_rows(docs: DataFrame) -> DataFrame:
    """One row per non-null track item of each valid playlist document.

    ``track_rank`` is the 1-based item position, counting null-track items,
    which are then skipped.  Null previews are kept.
    """
    t = F.col("item").getField("track")
    return playlist_items(docs).select(
        "snapshot_id", "playlist_id", "fetched_at", (F.col("pos") + 1).cast("int").alias("track_rank"), *flat_track(t)
    )


def successful_responses(lookups: DataFrame, endpoint: str | None = None) -> DataFrame:
    """Distinct responses with status 200 and a valid JSON body (optionally of one endpoint).

    Copies of a landing are identical, so the status and endpoint filters run
    before the de-duplication and reach the Parquet scan.
    """
    return landed_once(_successful(lookups, endpoint), "response_id")


def _successful(lookups: DataFrame, endpoint: str | None) -> DataFrame:
    df = lookups.filter(F.col("status") == 200)
    if endpoint is not None:
        df = df.filter(F.col("endpoint") == endpoint)
    return with_valid_body(df)


def _entries(lookups: DataFrame, endpoint: str, schema) -> DataFrame:
    parsed = _successful(lookups, endpoint).select(
        "response_id", "request_id", "fetched_at",
        F.from_json("body", schema).getField(ENDPOINT_ENTRIES[endpoint]).alias("entries"),
    )
    return landed_once(parsed, "response_id").select(
        "response_id", "request_id", "fetched_at", F.posexplode("entries").alias("pos", "entry")
    ).filter(F.col("entry").isNotNull()).withColumn("position", (F.col("pos") + 1).cast("int")).drop("pos")


def track_entries(lookups: DataFrame) -> DataFrame:
    """Non-null track entries of successful track lookups, previews not yet filtered."""
    e = _entries(lookups, "tracks", TRACK_BATCH_DOC)
    return e.select("response_id", "fetched_at", "position", "entry", *flat_track(F.col("entry")))


def track_rows(lookups: DataFrame) -> DataFrame:
    """Flat track rows of successful lookups; entries without a preview give no row."""
    return track_entries(lookups).filter(F.col("track_preview_url").isNotNull()).drop("entry")


def primary_artist_rows(lookups: DataFrame) -> DataFrame:
    """First listed artist of every non-null track entry."""
    e = track_entries(lookups)
    first = F.get(F.col("entry").getField("artists"), 0)
    return e.select(
        "response_id", "position", "track_id",
        first.getField("id").alias("artist_id"), first.getField("name").alias("artist_name"),
    )


def artist_rows(lookups: DataFrame) -> DataFrame:
    """Flat artist rows of successful artist lookups."""
    e = _entries(lookups, "artists", ARTIST_BATCH_DOC)
    a = F.col("entry")
    return e.select(
        "response_id", "fetched_at", "position",
        a.getField("id").alias("artist_id"),
        a.getField("name").alias("artist_name"),
        a.getField("popularity").alias("artist_popularity"),
        middle_image_url(a.getField("images")).alias("artist_image_url"),
        a.getField("followers").getField("total").alias("artist_followers"),
        a.getField("external_urls").getField("spotify").alias("artist_url"),
    )


def audio_feature_rows(lookups: DataFrame) -> DataFrame:
    """One row of 13 features per non-null audio-feature entry."""
    e = _entries(lookups, "audio-features", AUDIO_BATCH_DOC)
    a = F.col("entry")
    return e.select(
        "response_id", "fetched_at", "position", a.getField("id").alias("track_id"),
        *[a.getField(c).alias(c) for c in AUDIO_FEATURES],
    )


def latest_per_key(rows: DataFrame, key: str, order: list[Column], columns: list[str], stamp: str = "fetched_at") -> DataFrame:
    """Per key, the row that is greatest by ``order``, with ``updated_at`` = its stamp.

    ``max_by`` aggregates partially on every task, so a hot key (one artist
    in many batches) is combined before the shuffle.
    """
    best = rows.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in columns if c != key], F.col(stamp).alias("updated_at")), F.struct(*order)).alias("_w")
    )
    return best.select(key, *[F.col(f"_w.{c}").alias(c) for c in columns if c != key], F.col("_w.updated_at"))


def upsert(store: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Store rows without an incoming row, unchanged, plus every incoming row.

    Both sides hold a key once, so one outer join reads each of them once.
    """
    old = store.select(key, F.struct("*").alias("old"))
    new = incoming.select(key, F.struct(*store.columns).alias("new"))
    arrived = F.col("new").isNotNull()
    return old.join(new, key, "full_outer").select(
        *[F.when(arrived, F.col("new")[c]).otherwise(F.col("old")[c]).alias(c) for c in store.columns]
    )


def latest_playlist_tracks(docs: DataFrame) -> DataFrame:
    rows = playlist_rows(docs)
    order = [F.col("fetched_at"), F.col("snapshot_id"), -F.col("track_rank")]
    return latest_per_key(rows.filter(F.col("track_id").isNotNull()), "track_id", order, TRACK_COLUMNS)


def latest_lookup_tracks(lookups: DataFrame) -> DataFrame:
    rows = track_rows(lookups)
    order = [F.col("fetched_at"), F.col("response_id"), -F.col("position")]
    return latest_per_key(rows.filter(F.col("track_id").isNotNull()), "track_id", order, TRACK_COLUMNS)


def latest_lookup_artists(lookups: DataFrame) -> DataFrame:
    rows = artist_rows(lookups)
    order = [F.col("fetched_at"), F.col("response_id"), -F.col("position")]
    return latest_per_key(rows.filter(F.col("artist_id").isNotNull()), "artist_id", order, ARTIST_COLUMNS)


def latest_audio_features(lookups: DataFrame) -> DataFrame:
    rows = audio_feature_rows(lookups).filter(F.col("track_id").isNotNull())
    order = [F.col("fetched_at"), F.col("response_id"), -F.col("position")]
    return latest_per_key(rows, "track_id", order, ["track_id"] + AUDIO_FEATURES)


def merged_track_candidates(docs: DataFrame, lookups: DataFrame) -> DataFrame:
    """Latest track row per id across playlist documents and track lookups.

    Ties on the fetch time prefer the lookup response, then the higher
    snapshot or response id, then the first position.
    """
    from_docs = playlist_rows(docs).select(
        *TRACK_COLUMNS, "fetched_at", F.lit(0).alias("_src"), F.col("snapshot_id").alias("_doc"),
        F.col("track_rank").alias("_pos"),
    )
    from_lookups = track_rows(lookups).select(
        *TRACK_COLUMNS, "fetched_at", F.lit(1).alias("_src"), F.col("response_id").alias("_doc"),
        F.col("position").alias("_pos"),
    )
    rows = from_docs.unionByName(from_lookups).filter(F.col("track_id").isNotNull())
    order = [F.col("fetched_at"), F.col("_src"), F.col("_doc"), -F.col("_pos")]
    return latest_per_key(rows, "track_id", order, TRACK_COLUMNS)


def merged_artists(docs: DataFrame, lookups: DataFrame, store: DataFrame) -> DataFrame:
    """Artists store after one upsert from artist lookups and first artists of tracks.

    Artist lookups carry every detail, tracks only id and name.  The name comes
    from the latest of them all; ties prefer artist lookups, then track lookups.
    The details come from the latest artist lookup, else from the store.  Stored
    rows travel through the same aggregation, so every source is read once.
    """
    details = [c for c in ARTIST_COLUMNS if c not in ("artist_id", "artist_name")]

    def entries(df: DataFrame, source: int, stamp: str, document, position) -> DataFrame:
        known = [F.col(c) if c in df.columns else F.lit(None).cast(store.schema[c].dataType).alias(c) for c in details]
        place = F.struct(F.col(stamp).alias("at"), F.lit(source).alias("source"), document.alias("doc"), (-position).alias("first"))
        return df.select("artist_id", "artist_name", F.struct(*known).alias("details"), place.alias("place"))

    def first_artist(track: Column) -> list[Column]:
        artist = F.get(track.getField("artists"), 0)
        return [artist.getField("id").alias("artist_id"), artist.getField("name").alias("artist_name")]

    response, position = F.col("response_id"), F.col("position")
    of_tracks = track_entries(lookups).select("response_id", "fetched_at", "position", *first_artist(F.col("entry")))
    items = playlist_items(docs)
    of_playlists = items.select("snapshot_id", "fetched_at", "pos", *first_artist(F.col("item").getField("track")))
    rows = (
        entries(artist_rows(lookups), 3, "fetched_at", response, position)
        .unionByName(entries(of_tracks, 2, "fetched_at", response, position))
        .unionByName(entries(of_playlists, 1, "fetched_at", F.col("snapshot_id"), F.col("pos")))
        .unionByName(entries(store, 0, "updated_at", F.lit(0).cast("bigint"), F.lit(0)))
    ).filter(F.col("artist_id").isNotNull())
    source, named = F.col("place.source"), F.struct("artist_name", F.col("place.at").alias("updated_at"))
    merged = rows.groupBy("artist_id").agg(
        F.max_by(named, F.when(source > 0, F.col("place"))).alias("fetched"),
        F.max_by(named, F.when(source == 0, F.col("place"))).alias("stored"),
        F.max_by("details", F.when(source == 3, F.col("place"))).alias("looked_up"),
        F.max_by("details", F.when(source == 0, F.col("place"))).alias("stored_details"),
    )
    name, known = F.coalesce("fetched", "stored"), F.coalesce("looked_up", "stored_details")
    return merged.select(
        "artist_id", name["artist_name"].alias("artist_name"), *[known[c].alias(c) for c in details],
        name["updated_at"].alias("updated_at"),
    )


def payload_batches(rows: DataFrame, id_col: str = "response_id") -> DataFrame:
    """Pack each response's flat rows into one ``{"payload": [...]}`` document.

    A response holds at most one lookup batch, so each group is bounded by
    the batch size.  Null values are written as explicit nulls.
    """
    packed = rows.groupBy(id_col).agg(
        F.sort_array(F.collect_list(F.struct(F.col("position"), F.struct(*TRACK_COLUMNS).alias("row")))).alias("_rows")
    )
    payload = F.struct(F.transform("_rows", lambda x: x.getField("row")).alias("payload"))
    return packed.select(
        id_col,
        F.size("_rows").cast("int").alias("n_rows"),
        F.to_json(payload, {"ignoreNullFields": "false"}).alias("payload"),
    )
