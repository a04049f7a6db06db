"""Batched lookups against an external service, run as a distributed Spark job.

Ids are cut into batches, a fixed number of partitions each call a
caller-supplied ``fetch(ids) -> (status, body)`` for their batches, and
every attempt becomes a landed response row.  The rows should be written
(``land``) before anything reads them, so a re-run task never repeats a
request that downstream jobs already used.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sonarch.operators.lookups import batches_of

RESPONSE = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("requested_ids", T.ArrayType(T.StringType())),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)


log = logging.getLogger(__name__)

# Status of an attempt that ended in an exception.
NO_RESPONSE = 0


def request_batches(ids: DataFrame, id_col: str = "track_id", size: int = 50) -> DataFrame:
    """One row per batch: ``(batch_no, requested_ids)`` in id order, at most ``size`` ids each."""
    numbered = batches_of(ids.select(id_col).distinct(), id_col, size)
    return numbered.groupBy("batch_no").agg(
        F.sort_array(F.collect_list(F.struct("position", id_col))).alias("_ids")
    ).select("batch_no", F.transform("_ids", lambda x: x.getField(id_col)).alias("requested_ids"))


def _caller(fetch, endpoint: str, max_attempts: int, min_interval: float, retry_wait: float, on_unauthorized, sleep, context):
    def run(batches):
        last_call = [0.0]
        for pdf in batches:
            for batch_no, ids, *known in zip(pdf["batch_no"], pdf["requested_ids"], *(pdf[c] for c in context)):
                ids, out = list(ids), []
                for attempt in range(1, max_attempts + 1):
                    wait = last_call[0] + min_interval - time.monotonic()
                    if wait > 0:
                        sleep(wait)
                    last_call[0] = time.monotonic()
                    try:
                        status, body = fetch(ids, attempt=attempt, **dict(zip(context, known))) if context else fetch(ids)
                    except Exception as error:  # one broken call must not lose the responses of the others
                        log.warning("lookup of batch %s failed: %s", batch_no, error)
                        status, body = NO_RESPONSE, None
                    out.append((int(batch_no), endpoint, attempt, ids, int(status),
                                datetime.now(timezone.utc), body if status == 200 else None))
                    if status == 200:
                        break
                    if status == 401 and on_unauthorized is not None:
                        on_unauthorized()
                    elif status == 429:
                        sleep(retry_wait)
                yield pd.DataFrame(out, columns=RESPONSE.fieldNames())

    return run


def batched_lookup(
    batches: DataFrame,
    fetch: Callable[[list[str]], tuple[int, str | None]],
    endpoint: str,
    partitions: int = 8,
    max_attempts: int = 3,
    requests_per_second: float | None = None,
    retry_wait: float = 60.0,
    on_unauthorized: Callable[[], None] | None = None,
    sleep: Callable[[float], None] = time.sleep,
    context: tuple[str, ...] = (),
) -> DataFrame:
    """Call ``fetch`` once per batch attempt; up to ``max_attempts`` tries, success ends the loop.

    A call that raises counts as a failed attempt with status 0.  The responses
    of a batch leave the task before the next batch is sent.  With ``context``, a
    call also gets the attempt's number and these columns of its batch, by name.

    The partition count is fixed so the allowed request rate can be divided
    among the parallel callers: each waits ``partitions / rate`` seconds
    between its own calls.
    """
    min_interval = 0.0 if not requests_per_second else partitions / float(requests_per_second)
    spread = batches.repartition(partitions, "batch_no")
    return spread.mapInPandas(
        _caller(fetch, endpoint, max_attempts, min_interval, retry_wait, on_unauthorized, sleep, context), RESPONSE
    )


def land(responses: DataFrame, path: str, start_id: int = 0) -> DataFrame:
    """Write the response rows once (numbering them) and return the landed copy."""
    numbered = responses.withColumn("response_id", F.monotonically_increasing_id() + F.lit(start_id))
    numbered.write.mode("errorifexists").parquet(path)
    return responses.sparkSession.read.parquet(path)
