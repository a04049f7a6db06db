"""Sharding by fixed virtual slots.

Records are hashed into a fixed number of slots, and a small stored table says
which shard holds each slot.  Growing or evening out the shards writes a new
version of that table; only the records of the slots that it moves have to move.

Everything here is DataFrame operations.  The table of slots always has the same
number of rows, so it may be sorted, aggregated and broadcast as a whole.  No
task gets more than a lane of a slot, and a record's lane follows its place in
the stored table, so that even rows that are equal throughout are spread.

A null text counts as empty, a null id is an id like any other, and repeated
rows are records of their own.  Texts may be of any length.  Extra columns are
ignored, and an empty table gives an empty result (its map still covers all slots).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SLOTS = 4096


def slot_records(docs: DataFrame, slots: int = SLOTS, lanes: int = 16) -> DataFrame:
    """doc_id, size, text_crc32 and virtual_slot of every document, to be stored before use.

    ``size`` is the text's length in UTF-8 plus one byte for its end.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.pmod(F.monotonically_increasing_id(), F.lit(lanes)).cast("int").alias("lane"))
    return sized.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int"))


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def edit_map(records: DataFrame, shards: int, before: DataFrame | None = None, slots: int = SLOTS) -> DataFrame:
    """virtual_slot and shard of every slot, with the bytes of the shards near equal.

    Slots are placed from the largest to the smallest.  One stays where ``before``
    has it as long as that shard has room for it; any other goes to the lightest shard.
    """
    loads = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot")).join(loads, "virtual_slot", "left")
    if before is None:
        every = every.withColumn("was", F.lit(None).cast("int"))
    else:
        every = every.join(before.select("virtual_slot", F.col("shard").alias("was")), "virtual_slot", "left")
    # a byte for each slot spreads the empty ones too
    every = every.withColumn("bytes", F.coalesce("bytes", F.lit(0)) + 1)
    queue = every.agg(F.sort_array(F.collect_list(F.struct("bytes", "virtual_slot", "was")), asc=False).alias("queue"),
                      F.ceil(F.sum("bytes") / shards).alias("room"))

    def place(state: Column, slot: Column) -> Column:
        load, own = state["load"], F.get(state["load"], slot["was"])
        stays = (slot["was"] < shards) & ((own + slot["bytes"] <= F.col("room")) | (own == 0))
        lightest = (F.array_position(load, F.array_min(load)) - 1).cast("int")
        return _bound(F.when(stays, slot["was"]).otherwise(lightest), lambda shard: F.struct(
            F.transform(load, lambda held, k: F.when(k == shard, held + slot["bytes"]).otherwise(held)).alias("load"),
            F.array_append(state["shard"], shard).alias("shard")))

    start = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("load"), F.array().cast("array<int>").alias("shard"))
    placed = queue.select(F.inline(F.arrays_zip(F.col("queue.virtual_slot").alias("virtual_slot"), F.aggregate("queue", start, place)["shard"].alias("shard"))))
    return placed.select("virtual_slot", "shard")


def write_map(slot_map: DataFrame, folder: str, version: int) -> None:
    """Add a version of the map to those in ``folder``; a failed write leaves the earlier ones as they are."""
    slot_map.coalesce(1).write.parquet(f"{folder.rstrip('/')}/version={version}")


def read_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/version={version}")


def shard_records(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """The stored records with their shard and their place in it, gapless from 0."""
    lanes = records.groupBy("virtual_slot", "lane").agg(F.count("*").alias("rows")).join(F.broadcast(slot_map), "virtual_slot")
    before = Window.partitionBy("shard").orderBy("virtual_slot", "lane").rowsBetween(Window.unboundedPreceding, -1)
    lanes = lanes.select("virtual_slot", "lane", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    in_lane = F.row_number().over(Window.partitionBy("virtual_slot", "lane").orderBy("doc_id", "text_crc32"))
    numbered = records.withColumn("number", in_lane).join(F.broadcast(lanes), ["virtual_slot", "lane"])
    return numbered.select("doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("first") + F.col("number") - 1).alias("place"))
