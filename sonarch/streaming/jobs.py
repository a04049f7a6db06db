"""The streaming jobs: flat chart rows, the chart refresh and the store upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sonarch.operators import charts, ingest
from sonarch.schemas import ARTIST_COLUMNS, ARTIST_STORE, LOOKUP_RESPONSES, PLAYLIST_DOCS, TRACK_COLUMNS, TRACK_STORE
from sonarch.sources import versioned
from sonarch.sources.documents import split_valid
from sonarch.streaming.last_lists import with_list_before


def _batch_ids(spark: SparkSession, root: str) -> list[int]:
    fs, p, _ = versioned._hadoop_fs(spark, root)
    if not fs.exists(p):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id="))


def _read_batches(spark: SparkSession, root: str, schema: T.StructType, from_batch: int = 0) -> DataFrame:
    """Union of the ``batch_id=N`` folders below ``root`` with N >= ``from_batch``.

    The batch id is a partition column, so older folders are pruned, not read.
    """
    if not [b for b in _batch_ids(spark, root) if b >= from_batch]:
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(root)
    return df.filter(F.col("batch_id") >= from_batch).select(*schema.fieldNames())


def _run(stream: DataFrame, fn, checkpoint: str) -> None:
    """Hand every micro-batch to ``fn``, which may read it more than once."""
    def batch(df: DataFrame, batch_id: int) -> None:
        held = df.persist()
        try:
            fn(held, batch_id)
        finally:
            held.unpersist()

    query = (
        stream.writeStream.foreachBatch(batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _landings(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    """Everything that lands, repeated landings included."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch_id={batch_id}")


PLAYLIST_ROWS = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("playlist_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("track_rank", T.IntegerType()),
    ]
    + [f for f in TRACK_STORE.fields if f.name in TRACK_COLUMNS]
)


# ---- flat chart rows ------------------------------------------------------------


def run_playlist_rows(spark: SparkSession, source: str, out_root: str, checkpoint: str, max_files: int | None = None) -> None:
    """Append the flat rows of every landed playlist document to ``out_root/rows``."""
    rows_root, bad_root = f"{out_root}/rows", f"{out_root}/quarantine"

    def batch(df: DataFrame, batch_id: int) -> None:
        valid, bad = split_valid(df)
        _write_batch(ingest.playlist_rows(valid).select(*PLAYLIST_ROWS.fieldNames()), rows_root, batch_id)
        _write_batch(bad, bad_root, batch_id)

    _run(_landings(spark, source, PLAYLIST_DOCS, max_files).dropDuplicates(["snapshot_id"]), batch, checkpoint)


def read_playlist_rows(spark: SparkSession, out_root: str) -> DataFrame:
    return _read_batches(spark, f"{out_root}/rows", PLAYLIST_ROWS)


# ---- chart refresh ----------------------------------------------------------------

CHART = T.StructType(
    [
        T.StructField("playlist_id", T.StringType()),
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("track_rank", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]
)
# Store rows carry the position of the fetch that wrote them, so that a late,
# older landing never replaces a newer row.  Rows of the original store have
# null positions and lose to any landed row.
_ORDER_COLS = [
    T.StructField("_stamp", T.TimestampType()),
    T.StructField("_seq", T.LongType()),
    T.StructField("_pos", T.IntegerType()),
]
TRACK_VERSION = T.StructType(TRACK_STORE.fields + _ORDER_COLS)
ARTIST_VERSION = T.StructType(ARTIST_STORE.fields + _ORDER_COLS)


def _with_order(store: DataFrame) -> DataFrame:
    return store.withColumn("_stamp", F.lit(None).cast("timestamp")).withColumn(
        "_seq", F.lit(None).cast("bigint")
    ).withColumn("_pos", F.lit(None).cast("int"))


def _merge_latest(base: DataFrame, incoming: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per key the row with the greatest (stamp, seq, -pos); landed rows beat original rows."""
    both = base.unionByName(incoming)
    order = F.struct(
        F.col("_stamp").isNotNull(), F.col("_stamp"), F.col("_seq"), -F.col("_pos")
    )
    keep = [c for c in columns if c != key] + ["updated_at", "_stamp", "_seq", "_pos"]
    best = both.groupBy(key).agg(F.max_by(F.struct(*keep), order).alias("_w"))
    return best.select(key, *[F.col(f"_w.{c}").alias(c) for c in keep])


def _ensure_base(spark: SparkSession, root: str, store: DataFrame, schema: T.StructType) -> None:
    """Write the store as landed once, as the base the deltas apply to."""
    if versioned.latest_version(spark, f"{root}/base") is None:
        versioned.write_version(_with_order(store).select(*schema.fieldNames()), f"{root}/base", 0)


def _latest_only(incoming: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Reduce a batch's rows to the latest per key before writing them as a delta."""
    empty = incoming.limit(0)
    return _merge_latest(empty, incoming, key, columns)


def _resolve(spark: SparkSession, root: str, key: str, columns: list[str], schema: T.StructType) -> DataFrame:
    """The store: its base and every batch's delta, latest landed row per key winning.

    Deltas are per batch, so a batch costs its own size; the merge runs once
    at read time and aggregates partially on every task.
    """
    folded = versioned.latest_version(spark, f"{root}/base") or 0
    base = versioned.read_latest(spark, f"{root}/base", schema)
    deltas = _read_batches(spark, f"{root}/deltas", schema, from_batch=folded)
    return _merge_latest(base, deltas, key, columns).select(*schema.fieldNames())


def _compact(spark: SparkSession, root: str, key: str, columns: list[str], schema: T.StructType) -> int | None:
    """Fold every delta written so far into a new base version; returns that version.

    Base version n holds the deltas of batches below n, and readers apply
    only deltas from n on, so nothing is deleted and a batch that lands
    while compacting is still applied.  Returns None when there is nothing
    to fold.
    """
    folded = versioned.latest_version(spark, f"{root}/base") or 0
    pending = [b for b in _batch_ids(spark, f"{root}/deltas") if b >= folded]
    if not pending:
        return None
    version = pending[-1] + 1
    merged = _resolve(spark, root, key, columns, schema)
    versioned.write_version(merged, f"{root}/base", version)
    return version


def run_chart_refresh(
    spark: SparkSession,
    source: str,
    chart_store: DataFrame,
    track_store: DataFrame,
    out_root: str,
    checkpoint: str,
    max_files: int | None = None,
) -> None:
    """Diff every landed snapshot against the chart before it, store the result, and upsert the snapshots' tracks.

    Two queries read the landings, each with its own progress below
    ``checkpoint``.  One keeps the last list of each playlist as keyed state and
    writes the charts that a batch brings to ``chart/deltas``.  The other writes
    the batch's tracks as deltas of the tracks store, and unparseable documents
    to ``quarantine``.  Neither remembers which documents have landed: a snapshot
    that is no newer than its playlist's last one changes no chart, and an
    upsert can be repeated.
    """
    stored_items = charts.stored_chart_items(chart_store)
    if versioned.latest_version(spark, f"{out_root}/chart/base") is None:
        initial = stored_items.withColumn("snapshot_id", F.lit(None).cast("bigint"))
        versioned.write_version(initial.select(*CHART.fieldNames()), f"{out_root}/chart/base", 0)
    _ensure_base(spark, f"{out_root}/tracks", track_store, TRACK_VERSION)

    def refresh(pairs: DataFrame, batch_id: int) -> None:
        lists = pairs.select("playlist_id", "snapshot_id", F.inline(F.arrays_zip("track_ids", "ranks"))).withColumnRenamed("ranks", "track_rank")
        before = pairs.select("playlist_id", "snapshot_id", F.inline(F.arrays_zip("old_track_ids", "old_ranks")))
        # a playlist's very first snapshot is compared with the stored chart
        stored = stored_items.filter(F.col("track_rank").isNotNull()).join(pairs.filter("first").select("playlist_id", "snapshot_id"), "playlist_id")
        olds = before.toDF("playlist_id", "snapshot_id", "track_id", "old_rank").unionByName(
            stored.select("playlist_id", "snapshot_id", "track_id", F.col("track_rank").alias("old_rank")))
        diffs = charts.diff(pairs, lists.withColumnRenamed("track_ids", "track_id"), olds, "rank").drop("playlist_id")
        last = pairs.groupBy("playlist_id").agg(F.max("snapshot_id").alias("snapshot_id"))
        # an empty chart is a single row without a status
        _write_batch(last.join(diffs, "snapshot_id", "left").select(*CHART.fieldNames()), f"{out_root}/chart/deltas", batch_id)

    def upsert(df: DataFrame, batch_id: int) -> None:
        valid, bad = split_valid(df)
        rows = ingest.playlist_rows(valid).filter(F.col("track_id").isNotNull())
        incoming = rows.select(
            *TRACK_COLUMNS, F.col("fetched_at").alias("updated_at"), F.col("fetched_at").alias("_stamp"),
            F.col("snapshot_id").alias("_seq"), F.col("track_rank").alias("_pos"),
        )
        _write_batch(_latest_only(incoming, "track_id", TRACK_COLUMNS), f"{out_root}/tracks/deltas", batch_id)
        _write_batch(bad.dropDuplicates(["snapshot_id"]), f"{out_root}/quarantine", batch_id)

    landings = _landings(spark, source, PLAYLIST_DOCS, max_files)
    _run(with_list_before(landings), refresh, f"{checkpoint}/charts")
    _run(landings, upsert, f"{checkpoint}/tracks")


def read_chart(spark: SparkSession, out_root: str) -> DataFrame:
    """The chart of each playlist's latest snapshot; playlists without one keep their stored chart."""
    deltas = _read_batches(spark, f"{out_root}/chart/deltas", CHART)
    last = deltas.groupBy("playlist_id").agg(F.max("snapshot_id").alias("snapshot_id"))
    kept = versioned.read_latest(spark, f"{out_root}/chart/base", CHART).join(last, "playlist_id", "left_anti")
    latest = deltas.join(last, ["playlist_id", "snapshot_id"], "left_semi").filter(F.col("status").isNotNull())
    return latest.select(*CHART.fieldNames()).unionByName(kept)


def read_refreshed_tracks(spark: SparkSession, out_root: str) -> DataFrame:
    return _resolve(spark, f"{out_root}/tracks", "track_id", TRACK_COLUMNS, TRACK_VERSION).select(*TRACK_STORE.fieldNames())


# ---- lookup upserts -----------------------------------------------------------------


def _run_lookup_upsert(
    spark: SparkSession, source: str, store: DataFrame, out_root: str, checkpoint: str,
    rows_fn, key: str, columns: list[str], version_schema: T.StructType, max_files: int | None,
) -> None:
    store_root = f"{out_root}/store"
    _ensure_base(spark, store_root, store, version_schema)

    def batch(df: DataFrame, batch_id: int) -> None:
        _, bad = split_valid(df)
        _write_batch(bad.dropDuplicates(["response_id"]), f"{out_root}/quarantine", batch_id)
        rows = rows_fn(df).filter(F.col(key).isNotNull())
        incoming = rows.select(
            *columns, F.col("fetched_at").alias("updated_at"), F.col("fetched_at").alias("_stamp"),
            F.col("response_id").alias("_seq"), F.col("position").alias("_pos"),
        )
        _write_batch(_latest_only(incoming, key, columns).select(*version_schema.fieldNames()), f"{store_root}/deltas", batch_id)

    # an upsert can be repeated, so repeated landings need no memory of their own
    _run(_landings(spark, source, LOOKUP_RESPONSES, max_files), batch, checkpoint)


def run_track_lookup_upsert(spark, source, track_store, out_root, checkpoint, max_files=None) -> None:
    """Upsert previewed track lookups into the tracks store as they land."""
    _run_lookup_upsert(spark, source, track_store, out_root, checkpoint, ingest.track_rows, "track_id",
                       TRACK_COLUMNS, TRACK_VERSION, max_files)


def run_artist_lookup_upsert(spark, source, artist_store, out_root, checkpoint, max_files=None) -> None:
    """Upsert artist lookups into the artists store as they land."""
    _run_lookup_upsert(spark, source, artist_store, out_root, checkpoint, ingest.artist_rows, "artist_id",
                       ARTIST_COLUMNS, ARTIST_VERSION, max_files)


def compact_store(spark: SparkSession, out_root: str, store_schema: T.StructType, version_schema: T.StructType) -> int | None:
    """Fold the per-batch deltas of a lookup upsert store into a new base version."""
    key = store_schema.fieldNames()[0]
    columns = [c for c in store_schema.fieldNames() if c != "updated_at"]
    return _compact(spark, f"{out_root}/store", key, columns, version_schema)


def compact_refreshed_tracks(spark: SparkSession, out_root: str) -> int | None:
    """Fold the chart refresh's per-batch track deltas into a new base version."""
    return _compact(spark, f"{out_root}/tracks", "track_id", TRACK_COLUMNS, TRACK_VERSION)


def read_store(spark: SparkSession, out_root: str, store_schema: T.StructType, version_schema: T.StructType) -> DataFrame:
    key = store_schema.fieldNames()[0]
    columns = [c for c in store_schema.fieldNames() if c != "updated_at"]
    return _resolve(spark, f"{out_root}/store", key, columns, version_schema).select(*store_schema.fieldNames())


__all__ = [
    "run_playlist_rows", "read_playlist_rows", "run_chart_refresh", "read_chart", "read_refreshed_tracks",
    "run_track_lookup_upsert", "run_artist_lookup_upsert", "read_store", "compact_store", "compact_refreshed_tracks",
]
