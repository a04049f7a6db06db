"""Jobs that send lookups and store what comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sonarch.plans.runs import queued_backfill_job
from sonarch.session import run_dir
from sonarch.sources.recorded import RecordedService
from sonarch.sources.tables import read_artist_store, read_lookup_queue, read_service_records, read_track_store


def queued_lookup_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every queued track id, with what both stores hold for it after the backfill.

    The queue is sent to the recorded service, whose answers lie in ``service_records``.
    """
    queue = read_lookup_queue(spark, data_dir).withColumnRenamed("request_id", "batch_no")
    service = RecordedService(read_service_records(spark, data_dir))
    return queued_backfill_job(spark, queue, service.send, read_track_store(spark, data_dir), read_artist_store(spark, data_dir), run_dir(spark, "backfill"))
