import hashlib
import itertools
import random
import re
from collections import Counter

import pytest

from sonarch.llm.collection_bwt import repeated_prefixes
from sonarch.llm.exact_dedup import dedup_exact, merge_runs
from sonarch.llm.ngram_join import _cells, link_sets, similar_groups
from sonarch.llm.suffix_dedup import remove_repeats

SCHEMA = "doc_id long, text string, n long, key string, digest string"  # the last three clash with names used inside


def _table(spark, texts):
    return spark.createDataFrame([(k, t, None, "x", "y") for k, t in enumerate(texts)], SCHEMA)


@pytest.fixture()
def texts(prose):
    base, passage = prose(120), prose(60)
    words = base.split()
    near = [" ".join(words[:k] + ["changed"] + words[k + 1:]) for k in (3, 50, 100)]
    return [base, base.upper(), base, *near, None, "", "  \n", "two words", "Two Words", passage, prose(20) + " " + passage, passage + " " + prose(9),
            "ab" * 400, "ab" * 130 + "c", prose(3000), prose(5)]


def test_exact_groups(spark, texts):
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    rows = {r.doc_id: r for r in dedup_exact(_table(spark, texts)).collect()}
    for k, t in enumerate(lower):
        same = [j for j, u in enumerate(lower) if u == t]
        assert (rows[k].keep_id, rows[k].group_size, rows[k].kept) == (max(same), len(same), k == max(same))
        assert rows[k].text_sha256 == hashlib.sha256(t.encode()).hexdigest()
    assert dedup_exact(_table(spark, [])).count() == 0


def test_runs_merge_across_rounds_and_pieces(spark):
    """Thousands of digests in several runs, pieces and rounds, one of them a third of all rows."""
    rng = random.Random(3)
    rows = []
    for k in range(6000):
        digest = hashlib.sha256(b"%d" % (0 if rng.random() < 0.33 else rng.randrange(3000))).digest()
        rows.append((None if k % 50 == 0 else k, digest, digest[0]))
    table = spark.createDataFrame(rows, "doc_id long, digest binary, proof long").repartition(7)
    expected = {}
    for doc_id, digest, _ in rows:
        expected.setdefault(digest, []).append(doc_id)
    for keep, best in (("largest", max), ("smallest", min)):
        found = merge_runs(table, base=2, keep=keep).collect()
        assert len(found) == len(expected)
        for r in found:
            ids = expected[bytes(r.digest)]
            assert (r.keep_id, r.group_size) == (best([i for i in ids if i is not None], default=None), len(ids))


def test_texts_that_share_a_digest_are_an_error(spark):
    table = spark.createDataFrame([(1, b"x" * 32, 5), (2, b"x" * 32, 6)], "doc_id long, digest binary, proof long")
    with pytest.raises(Exception, match="share a digest"):
        merge_runs(table).collect()


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block", [2, 1024])
def test_similar_groups_equal_brute_force(spark, texts, block):
    sets = [_shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = similar_groups(_table(spark, texts), fragment_grams=500, block=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {k: (len(s), group[k]) for k, s in enumerate(sets)}
    assert max(Counter(group).values()) > 3


def test_similar_groups_of_nothing(spark):
    assert similar_groups(_table(spark, [])).count() == 0


def test_overlaps_do_not_depend_on_the_fragments():
    import numpy as np

    sets = [np.arange(k, 100 + k, dtype=np.int64) for k in (0, 5, 40)]
    assert link_sets(sets, 80, width=7) == link_sets(sets, 80) == [(0, 1)]


def test_repeated_prefixes_equal_brute_force():
    rng = random.Random(1)
    for _ in range(100):
        length = rng.choice([1, 2, 4, 7])
        strings = [bytes(rng.choice(b"ab\x00\xf4") for _ in range(rng.randint(0, 25))) for _ in range(rng.randint(1, 9))]
        count = Counter(s[k : k + length] for s in strings for k in range(len(s) - length + 1))
        expected = [[k + length <= len(s) and count[s[k : k + length]] > 1 for k in range(len(s))] for s in strings]
        assert [f.tolist() for f in repeated_prefixes(strings, length)] == expected


@pytest.mark.parametrize("most", [1, 2000])
def test_removed_passages_equal_brute_force(spark, texts, most):
    raw = [(t or "").encode() for t in texts]
    count = Counter(t[k : k + 200] for t in raw for k in range(len(t) - 199))
    rows = {r.doc_id: r for r in remove_repeats(_table(spark, texts), most=most).collect()}
    assert len(rows) == len(texts)
    for k, t in enumerate(raw):
        gone = bytearray(len(t))
        for at in range(len(t) - 199):
            if count[t[at : at + 200]] > 1:
                gone[at : at + 200] = b"\x01" * 200
        kept = bytes(b for b, g in zip(t, gone) if not g)
        assert (rows[k].n_bytes, rows[k].n_removed, rows[k].n_spans) == (len(t), sum(gone), len(re.findall(b"\x01+", bytes(gone))))
        assert rows[k].kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert remove_repeats(_table(spark, [])).count() == 0


def test_chance_n_grams_do_not_chain_large_cells(spark):
    """Twenty groups of near copies, each with one n-gram in common with the next, are not compared with each other."""
    rng = random.Random(4)
    gram = lambda: rng.randrange(-(1 << 63), 1 << 63)
    bases, chance = [[gram() for _ in range(60)] for _ in range(20)], [gram() for _ in range(21)]
    rows = [(10 * k + m, [*base[:m], gram(), *base[m + 1:], *(chance[k : k + 2] if m == 0 else [])]) for k, base in enumerate(bases) for m in range(3)]
    sets = spark.createDataFrame(rows, "node long, grams array<long>")
    assert {r.component for r in _cells(sets, 80, 1024, 10**6).collect()} == {0}  # few enough to be compared at once
    for block, block_grams in ((8, 10**6), (1024, 1000)):
        found = {r.node: r.component for r in _cells(sets, 80, block, block_grams).collect()}
        assert found == {node: node // 10 * 10 for node, _ in rows}
