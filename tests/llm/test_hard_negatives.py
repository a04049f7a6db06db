import numpy as np
from pyspark.sql import functions as F

from sonarch.llm.hard_negatives import mine_hard_negatives
from sonarch.llm.rtree import Tree, tile

SCHEMA = "vec_id long, label int, embedding array<float>, part string, score string"  # the last two clash with names used inside


def _brute_force(rows, positives=5, negatives=10):
    whole = {k: (label, [int(np.floor(256 * x)) for x in v]) for k, label, v in rows}
    score = lambda a, b: sum(x * y for x, y in zip(whole[a][1], whole[b][1]))
    out = set()
    for a in (k for k in whole if k % 10 == 0):
        ranked = sorted((-score(a, b), b) for b in whole if b != a)
        same = [(-s, b) for s, b in ranked if whole[b][0] == whole[a][0]][:positives]
        for ps, p in same:
            fits = [(-s, b) for s, b in ranked if whole[b][0] != whole[a][0] and 30 * ps <= -100 * s <= 90 * ps][:negatives]
            out |= {(a, p, rank, n, ps, ns) for rank, (ns, n) in enumerate(fits, 1)}
    return out


def test_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(4, 6))
    rows = [(k, k % 4, (centres[k % 4 if k % 5 else 0] + rng.normal(size=6) * 0.4).round(1).tolist()) for k in range(400)]
    rows += [(1000 + k, 1, rows[0][2]) for k in range(60)] + [(2000, 3, [0.0] * 6), (2010, 9, [1.0] * 6), (2011, 2, [0.5, 0.25])]
    odd = [(3000, None, [1.0] * 6), (3010, 1, None), (3020, 1, [None] * 6), (None, 1, [1.0] * 6), (3030, 1, [float("nan")] * 6), rows[3]]
    table = spark.createDataFrame([(*row, "x", "y") for row in rows + odd], SCHEMA)
    for leaf, part_rows in ((512, 65536), (7, 50)):
        found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, leaf=leaf, part_rows=part_rows)
        got = [tuple(r) for r in found.collect()]
        assert len(got) > 500 and len(set(got)) == len(got) and set(got) == _brute_force([(k, n, np.float32(v).tolist()) for k, n, v in rows])


def test_nothing_to_mine(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(table, F.col("vec_id") % 10 == 0).count() == 0


def test_far_boxes_are_not_opened():
    rng = np.random.default_rng(5)
    vectors = np.vstack([rng.integers(-20, 20, (200, 3)) + np.array(c) for c in ((900, 0, 0), (0, 900, 0), (-900, 0, 0), (0, 0, 900))])
    leaves = tile(vectors, 25)
    assert sorted(np.concatenate(leaves)) == list(range(800)) and max(map(len, leaves)) <= 25
    tree = Tree([(rows, np.zeros(len(rows)), vectors[rows]) for rows in leaves], fan_out=4)
    query = np.array([10, 1, 0])
    best = sorted((-int(s), k) for k, s in enumerate(vectors @ query))
    assert tree.search(query, 0, True, [(None, None)], 5) == [best[:5]]
    assert tree.visited <= 8  # of 32: only boxes around the nearest centre
    assert tree.search(query, 0, True, [(None, 1500)], 5) == [[x for x in best if -x[0] <= 1500][:5]] and tree.visited <= 24
