"""A lookup service that sometimes raises (made up for the test) loses no other response."""

from sonarch.sources.lookup import batched_lookup


def _unreliable():
    calls = []

    def fetch(ids):
        calls.append(ids)
        if "lost" in ids or ("late" in ids and calls.count(ids) == 1):
            raise ConnectionError("no answer")
        return 200, "{}"

    return fetch


def test_calls_that_raise_are_failed_attempts(spark):
    batches = spark.createDataFrame([(0, ["a"]), (1, ["late"]), (2, ["lost"])], "batch_no bigint, requested_ids array<string>")
    got = batched_lookup(batches, _unreliable(), "tracks", partitions=1, max_attempts=3).collect()
    assert sorted((r.requested_ids[0], r.attempt, r.status) for r in got) == [
        ("a", 1, 200), ("late", 1, 0), ("late", 2, 200), ("lost", 1, 0), ("lost", 2, 0), ("lost", 3, 0)
    ]
