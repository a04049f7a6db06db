import zlib

import pytest
from pyspark.sql import functions as F

from sonarch.llm.virtual_slots import edit_map, read_map, shard_records, slot_records, write_map

SCHEMA = "doc_id long, text string, shard string, bytes string, lane string"  # the last three clash with names used inside


@pytest.fixture()
def stored(spark, tmp_dir):
    def store(rows):
        slot_records(spark.createDataFrame([(*row, "x", "y", "z") for row in rows], SCHEMA)).write.parquet(f"{tmp_dir}/records")
        return spark.read.parquet(f"{tmp_dir}/records")

    return store


def test_every_record_has_a_place_in_shards_of_near_equal_bytes(stored, prose):
    rows = [(k, prose(k % 60)) for k in range(900)] + [(900, None), (901, ""), (None, "a"), (None, "é")] + [(7, "the same")] * 300
    records = stored(rows)
    found = shard_records(records, edit_map(records, 8)).collect()
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in found) == sorted(
        (k or -1, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for k, t in rows)
    bytes_of = [sum(r.size for r in found if r.shard == s) for s in range(8)]
    assert max(bytes_of) - min(bytes_of) <= 300 * 9  # the repeated record's slot can't be divided
    for s in range(8):
        assert sorted(r.place for r in found if r.shard == s) == list(range(sum(r.shard == s for r in found)))


def test_a_new_shard_takes_its_share_and_little_else_moves(spark, stored, prose, tmp_dir):
    records = stored([(k, prose(5 + k % 7)) for k in range(3000)])
    write_map(edit_map(records, 8), f"{tmp_dir}/map", 1)
    write_map(edit_map(records, 9, read_map(spark, f"{tmp_dir}/map", 1)), f"{tmp_dir}/map", 2)
    both = read_map(spark, f"{tmp_dir}/map", 1).join(read_map(spark, f"{tmp_dir}/map", 2).withColumnRenamed("shard", "now"), "virtual_slot")
    sizes = records.groupBy("virtual_slot").agg(F.sum("size").alias("size"))
    rows = both.join(sizes, "virtual_slot", "left").fillna(0, "size").collect()
    load = lambda some: sum(r["size"] + 1 for r in some)  # a slot counts one byte of its own
    moved = [r for r in rows if r.shard != r.now]
    assert len(rows) == 4096 and abs(load(moved) - load(rows) / 9) < load(rows) / 200
    assert load(r for r in moved if r.now == 8) > 0.95 * load(moved)
    assert {r.now for r in edit_map(records, 3, read_map(spark, f"{tmp_dir}/map", 2)).withColumnRenamed("shard", "now").collect()} == {0, 1, 2}


def test_no_records(stored):
    records = stored([])
    assert shard_records(records, edit_map(records, 8)).count() == 0 and edit_map(records, 8).count() == 4096
