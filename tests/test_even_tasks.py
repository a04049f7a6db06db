"""No task's share grows with the table."""

from pyspark.sql import functions as F

from sonarch.operators import autoencoder as ae
from sonarch.operators.ordering import with_ordinal


def test_numbered_rows_are_spread_evenly(spark):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        numbered = with_ordinal(spark.range(1_200_000), ["id"], "n")
        tasks = numbered.groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("rows"), F.sum(F.abs(F.col("n") - F.col("id"))).alias("off")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert sum(t.rows for t in tasks) == 1_200_000 and not any(t.off for t in tasks)
    assert max(t.rows for t in tasks) <= 1_200_000 * 0.4


def test_training_shards_stay_small(spark, monkeypatch):
    seen, average = [], ae._average
    monkeypatch.setattr(ae, "_average", lambda results: seen.append([r.n_rows for r in results.collect()]) or average(results))
    rows = spark.range(2000).select("id", (F.col("id") % 10 / 10).alias("x"))
    _, history = ae.train(rows, "id", [ae.Block("b", ["x"], ae.small_autoencoder_net(1, 2, 1))], epochs=2, shards=2, shard_rows=100)
    assert len(history) == 2
    for shards in seen:
        assert sum(shards) == 2000 and max(shards) < 300


def test_indicators_stay_small_in_training_rows(spark):
    rows = spark.range(50).select("id", (F.col("id") % 2).cast("int").alias("flag"), (F.col("id") / 50).alias("x"))
    dealt = ae.training_rows(rows, "id", ["flag", "x"], 2, 10, 0)
    assert dict(dealt.dtypes) == {"id": "bigint", "flag": "int", "x": "double"}
    assert dealt.rdd.getNumPartitions() == 5 and dealt.count() == 50
