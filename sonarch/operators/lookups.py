"""Batched lookups: outcomes of retried requests, failed and unknown ids, backfill batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonarch.functions import is_valid_json
from sonarch.operators.ingest import landed_once
from sonarch.operators.ordering import with_ordinal
from sonarch.schemas import TRACK_BATCH_DOC


def _ok(col_status="status", col_body="body"):
    return (F.col(col_status) == 200) & is_valid_json(col_body)


def _attempts(lookups: DataFrame) -> DataFrame:
    """Distinct responses without their bodies, and whether each is a success."""
    return landed_once(lookups.withColumn("ok", _ok()).drop("body"), "response_id")


def attempt_outcomes(lookups: DataFrame) -> DataFrame:
    """One row per request: attempts made, final status, success, size and time span."""
    once = _attempts(lookups)
    return once.groupBy("request_id").agg(
        F.max("endpoint").alias("endpoint"),
        F.countDistinct("attempt").cast("int").alias("attempts"),
        F.max_by("status", "attempt").alias("final_status"),
        F.bool_or("ok").alias("succeeded"),
        F.max(F.size("requested_ids")).cast("int").alias("n_ids"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def failed_ids(lookups: DataFrame) -> DataFrame:
    """Ids listed only by requests that never succeeded, per endpoint."""
    once = _attempts(lookups)
    req = once.groupBy("request_id").agg(F.bool_or("ok").alias("_succeeded"))
    attempts = once.join(req, "request_id")
    ids = attempts.select(
        "endpoint", "request_id", "status", "fetched_at", "response_id", "_succeeded",
        F.explode("requested_ids").alias("id"),
    )
    found = ids.filter("_succeeded").select("endpoint", "id").distinct()
    failed = ids.filter(~F.col("_succeeded"))
    agg = failed.groupBy("endpoint", "id").agg(
        F.countDistinct("request_id").alias("failed_requests"),
        F.max_by("status", F.struct("fetched_at", "response_id")).alias("last_status"),
    )
    return agg.join(found, ["endpoint", "id"], "left_anti").select(
        "endpoint", "id", F.col("failed_requests").cast("bigint"), F.col("last_status").cast("int")
    )


def track_outcomes(lookups: DataFrame) -> DataFrame:
    """What became of every requested track id: its best answer over all requests that list it.

    ``failed`` when none of them succeeded, ``unknown`` when the answer was null, ``no_preview``
    when the track has none, else ``stored``.
    """
    entries = F.from_json("body", TRACK_BATCH_DOC).getField("tracks")
    level = F.transform(entries, lambda t: F.when(t.isNull(), 1).when(t["preview_url"].isNull(), 2).otherwise(3))
    failed = F.transform("requested_ids", lambda _: F.lit(0))
    tracks = lookups.filter(F.col("endpoint") == "tracks")
    levels = tracks.select("response_id", "requested_ids", F.when(_ok(), level).otherwise(failed).alias("levels"))
    answers = landed_once(levels, "response_id").select(
        F.inline(F.arrays_zip(F.col("requested_ids").alias("track_id"), F.col("levels").alias("level")))
    )
    best = answers.filter(F.col("track_id").isNotNull()).groupBy("track_id").agg(F.max(F.coalesce("level", F.lit(1))).alias("best"))
    names = F.array(*[F.lit(name) for name in ("failed", "unknown", "no_preview", "stored")])
    return best.select("track_id", F.get(names, F.col("best")).alias("outcome"))


_ENTRY_ARRAYS = "struct<tracks: array<string>, artists: array<string>, audio_features: array<string>>"


def unknown_ids(lookups: DataFrame) -> DataFrame:
    """Requested ids answered with a null entry, and whether they were ever found.

    Entries are parsed as raw JSON text, so one schema serves every endpoint.
    """
    parsed = F.from_json("body", _ENTRY_ARRAYS)
    entries = (
        F.when(F.col("endpoint") == "tracks", parsed.getField("tracks"))
        .when(F.col("endpoint") == "artists", parsed.getField("artists"))
        .when(F.col("endpoint") == "audio-features", parsed.getField("audio_features"))
    )
    missing = F.transform(entries, lambda e: e.isNull())
    answered = lookups.filter(_ok()).select("response_id", "endpoint", "requested_ids", missing.alias("missing"))
    answers = landed_once(answered, "response_id").select(
        "endpoint", "requested_ids", F.posexplode("missing").alias("pos", "_null")
    ).select(
        "endpoint", F.get(F.col("requested_ids"), F.col("pos")).alias("id"), "_null",
    ).filter(F.col("id").isNotNull())
    agg = answers.groupBy("endpoint", "id").agg(
        F.sum(F.col("_null").cast("bigint")).alias("null_answers"),
        F.bool_or(~F.col("_null")).alias("ever_found"),
    )
    return agg.filter(F.col("null_answers") > 0)


def missing_ids(catalog: DataFrame, store: DataFrame) -> DataFrame:
    """Distinct catalog track ids absent from the tracks store."""
    ids = catalog.select("track_id").filter(F.col("track_id").isNotNull()).distinct()
    return ids.join(store.select("track_id"), "track_id", "left_anti")


def batches_of(ids: DataFrame, id_col: str = "track_id", size: int = 50) -> DataFrame:
    """Number ids in code-point order and cut them into batches of ``size``."""
    numbered = with_ordinal(ids.select(id_col), [id_col], "_i")
    return numbered.select(
        id_col,
        F.floor(F.col("_i") / size).cast("bigint").alias("batch_no"),
        (F.pmod(F.col("_i"), F.lit(size)) + 1).cast("int").alias("position"),
    )
