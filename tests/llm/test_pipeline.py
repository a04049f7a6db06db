import os

import pytest

from corpus_pipeline import STAGES, run

SCHEMA = "doc_id long, text string, n_chars long, key string, _row long"  # the last two clash with names used inside


def test_every_row_is_judged_by_itself_and_copies_leave_one(spark, prose, tmp_dir):
    long, short = [prose(60) for _ in range(6)], prose(12)
    stay = [(1, long[0]), (2, short), (3, long[1]), (3, long[2]), (4, long[3]), (None, long[4]), (None, long[5])]
    rows = stay + [(1, long[0]), (1, long[0]), (2, short), (4, "too short"), (None, long[4])]
    spark.createDataFrame([(k, t, len(t), "x", 5) for k, t in rows], SCHEMA).write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(k, 1) for k in range(1, 5)], "doc_id long, quality int").write.parquet(f"{tmp_dir}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, tmp_dir).write.parquet(f"{tmp_dir}/{number}")
        docs = spark.read.parquet(f"{tmp_dir}/{number}")
    assert sorted(map(tuple, docs.collect()), key=str) == sorted([(k, t, len(t), "x", 5) for k, t in stay], key=str)


def test_rows_stay_when_the_number_of_cores_changes(spark, prose, tmp_dir):
    texts = [prose(30) for _ in range(60)]
    spark.createDataFrame([(k, texts[k % 60], 0, "x", 5) for k in range(90)], SCHEMA).repartition(12).write.parquet(f"{tmp_dir}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_dir}/documents.parquet")
    try:
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", 4)
        kept = dict(STAGES)["exact dedup"](spark, docs, tmp_dir)
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", 3)
        kept.write.parquet(f"{tmp_dir}/kept")
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    assert sorted(r.doc_id for r in spark.read.parquet(f"{tmp_dir}/kept").collect()) == list(range(30, 90))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_all_stages_pack_what_is_left(spark, prose, tmp_dir):
    text = prose(80)
    rows = [(1, text, 0, "x", 5), (2, text, 0, "x", 5), (3, prose(90), 0, "x", 5), (4, "short", 0, "x", 5)]
    for name, some in (("full", rows), ("empty", [])):
        spark.createDataFrame(some, SCHEMA).write.parquet(f"{tmp_dir}/{name}/documents.parquet")
        spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_dir}/{name}/labels.parquet")
    packed = run(spark, f"{tmp_dir}/full").collect()
    assert sorted(r.doc_id for r in packed) == [2, 3] and len({r.sequence_id for r in packed}) == 1
    assert run(spark, f"{tmp_dir}/empty").count() == 0
