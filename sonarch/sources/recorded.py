"""A lookup service that answers from a table of recorded entries, for replays and trial runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonarch.operators.ingest import landed_once, with_valid_body
from sonarch.schemas import ENDPOINT_ENTRIES
from sonarch.sources.lookup import batched_lookup


def replay(ids: list[str], attempt: int, failures: list[int], answer: str) -> tuple[int, str | None]:
    """The attempt's recorded failure, or else the answer."""
    return (failures[attempt - 1], None) if attempt <= len(failures) else (200, answer)


class RecordedService:
    """Answers each id with the recorded body of its kind, or null where there is none that is valid JSON.

    ``records`` has ``record_id``, ``kind`` (``track`` or ``artist``) and ``body``.  The answers of a request
    are joined to it before it is sent, so no task needs the whole table.
    """

    def __init__(self, records: DataFrame, **options):
        self.records, self.options = records, {"retry_wait": 0.0, **options}

    def send(self, requests: DataFrame, endpoint: str) -> DataFrame:
        """A response row for each attempt; ``failures`` of a request, if any, are the statuses of its first ones."""
        entry = with_valid_body(self.records.filter(F.col("kind") == endpoint.removesuffix("s"))).select("record_id", "body")
        ids = requests.select("batch_no", F.posexplode("requested_ids").alias("place", "record_id"))
        answered = ids.join(landed_once(entry, "record_id"), "record_id", "left").groupBy("batch_no").agg(
            F.sort_array(F.collect_list(F.struct("place", F.coalesce("body", F.lit("null")).alias("body")))).alias("entries")
        )
        text = F.concat(F.lit(f'{{"{ENDPOINT_ENTRIES[endpoint]}": ['), F.array_join(F.coalesce("entries.body", F.array()), ", "), F.lit("]}"))
        failures = F.coalesce("failures", F.array().cast("array<int>")) if "failures" in requests.columns else F.array().cast("array<int>")
        full = requests.join(answered, "batch_no", "left").select("batch_no", "requested_ids", failures.alias("failures"), text.alias("answer"))
        return batched_lookup(full, replay, endpoint, context=("failures", "answer"), **self.options)
