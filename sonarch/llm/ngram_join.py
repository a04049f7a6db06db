"""Similarity join on word n-grams by vertical partitioning.

The global order of all n-grams (their hash order) is cut into fragments.

1. Each fragment tells, for every text, how many of its n-grams occur in
   another text too; summed over the fragments, this is the most that the text
   can have in common with any other.  Texts with too little drop out.
2. Of the others, the rarest n-grams of each text are enough to find every
   possible partner.  Texts that share one of them end up in the same cell;
   large cells are split where counts per fragment rule out a link.
3. Inside a cell, or each pair of blocks of a large cell, the overlaps of all
   pairs are counted fragment by fragment and summed, and only a spanning
   forest of the links leaves the task.

Texts with the same n-grams are one node throughout, so copies cost nothing.
No step limits the number of partners.

Null, empty and blank texts have no n-grams and link with nothing.  A text with
fewer than ``size`` words has one n-gram, the whole sequence.  Rows that repeat
a doc_id are separate documents; extra columns are ignored; an empty table
gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonarch.llm.components import connected_components
from sonarch.llm.textbytes import Words, byte_slices, mix, shingles
from sonarch.session import work_dir

_SLOTS = 1 << 24
_BUCKET = 1 << 15
_BINS = 256


def ngram_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and ascending distinct n-gram hashes of each text of a column."""
    words = Words()
    for first, last, data, offsets in byte_slices(column):
        starts, ends, bounds = words.split(data, offsets)
        grams, begin = shingles(words.hashes(data, starts, ends), bounds, size)
        for d in range(last - first):
            yield first + d, np.unique(grams[begin[d] : begin[d + 1]])


def set_key(grams: np.ndarray) -> int:
    """Signed 64-bit key of a set of n-grams."""
    total = np.array([grams.sum(), mix(grams).sum(), len(grams)], np.uint64)
    return int(mix(mix(total[:1]) + mix(total[1:2] + np.uint64(1)) + total[2:]).view(np.int64)[0])


def _profiles(docs: DataFrame, size: int) -> DataFrame:
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [(len(g), set_key(g) if len(g) else None) for _, g in ngram_sets(b.column(1), size)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([k for _, k in found], pa.int64())],
                                             ["doc_id", "n", "node"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(profile, f"doc_id {kind}, n long, node long")


def _in_common(docs: DataFrame, size: int, fragments: int) -> DataFrame:
    """``ref`` (low half of a node's key) and the number of its n-grams that occur in other texts, or more."""
    edges = np.array([(k << 64) // fragments for k in range(1, fragments)], np.uint64)

    def rows(kind: list[int], refs: list[np.ndarray], values: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(kind, pa.int64()), pa.array([r.astype("<u4").tobytes() for r in refs], pa.binary()),
                                           pa.array([v.astype("<u4").tobytes() for v in values], pa.binary())], ["fragment", "refs", "number"])

    def by_owner(refs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        """Counts on their way to the texts' own groups, which have negative numbers."""
        group = refs % np.uint32(fragments)
        order = np.argsort(group, kind="stable")
        cut = np.searchsorted(group[order], np.arange(fragments + 1))
        full = [k for k in range(fragments) if cut[k] < cut[k + 1]]
        return rows([-1 - k for k in full], [refs[order[cut[k] : cut[k + 1]]] for k in full], [counts[order[cut[k] : cut[k + 1]]] for k in full])

    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()

        def flush(refs: list[int], sets: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            gram, ref = np.concatenate(sets), np.repeat(np.array(refs, np.uint32), [len(s) for s in sets])
            order = np.argsort(gram)
            gram, ref = gram[order], ref[order]
            first = np.concatenate([[True], gram[1:] != gram[:-1]])
            again = np.concatenate([~first[1:], [False]]) | ~first
            yield by_owner(*np.unique(ref[again], return_counts=True))
            # an n-gram met twice is sent once, without an owner, as its owners are told already
            gram, ref = gram[first], np.where(again, np.uint32(0), ref)[first]
            cut = np.concatenate([[0], np.searchsorted(gram, edges), [len(gram)]])
            full = [k for k in range(fragments) if cut[k] < cut[k + 1]]
            yield rows(full, [ref[cut[k] : cut[k + 1]] for k in full], [gram[cut[k] : cut[k + 1]] & np.uint64(0xFFFFFFFF) for k in full])

        refs, sets, total = [], [], 0
        for b in batches:
            for _, grams in ngram_sets(b.column(0), size):
                if len(grams) and (key := set_key(grams)) not in sent:
                    sent.add(key)
                    refs.append(key & 0xFFFFFFFF)
                    sets.append(grams)
                    total += len(grams)
                if total > 1 << 21:
                    yield from flush(refs, sets)
                    refs, sets, total = [], [], 0
        if total:
            yield from flush(refs, sets)

    def blobs(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.frombuffer(b"".join(table.column(c).to_pylist()), "<u4") for c in ("refs", "number"))

    def count(table: pa.Table) -> pa.Table:
        refs, number = blobs(table)
        if table.column("fragment")[0].as_py() < 0:
            return table.select(["fragment", "refs", "number"])
        order = np.argsort(number)
        same = number[order[1:]] == number[order[:-1]]
        shared = refs[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]]
        return pa.Table.from_batches([by_owner(*np.unique(shared[shared > 0], return_counts=True))])

    def add_up(table: pa.Table) -> pa.Table:
        refs, number = blobs(table)
        distinct, at = np.unique(refs, return_inverse=True)
        return pa.table({"ref": distinct.astype(np.int64), "in_common": np.bincount(at, number, len(distinct)).astype(np.int64)})

    shape = "fragment long, refs binary, number binary"
    return (docs.select("text").mapInArrow(cut_up, shape).groupBy("fragment").applyInArrow(count, shape)
            .groupBy("fragment").applyInArrow(add_up, "ref long, in_common long"))


def _sets_of(docs: DataFrame, nodes: DataFrame, size: int) -> DataFrame:
    """node and n-grams of the given nodes.

    A bitmap of fixed size spares most other texts the trip; a join settles the rest.
    """
    slot = F.pmod("node", F.lit(_SLOTS))
    found = nodes.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / _BUCKET).alias("bucket")).agg(
        F.bitmap_construct_agg(F.col("slot") % _BUCKET).alias("bits")).collect()
    wanted = np.zeros(_SLOTS // 8, np.uint8)
    for bucket, bits in found:
        wanted[bucket * _BUCKET // 8 :][: len(bits)] = np.frombuffer(bits, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        there, sent = shared.value, set()
        for b in batches:
            keys, sets, total = [], [], 0
            for _, grams in ngram_sets(b.column(0), size):
                if len(grams):
                    key = set_key(grams)
                    at = key % _SLOTS
                    if there[at >> 3] >> (at & 7) & 1 and key not in sent:
                        sent.add(key), keys.append(key), sets.append(grams.view(np.int64))
                        total += len(grams)
                if total > 1 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sets, pa.list_(pa.int64()))], ["node", "grams"])
                    keys, sets, total = [], [], 0
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sets, pa.list_(pa.int64()))], ["node", "grams"])

    picked = docs.select("text").mapInArrow(pick, "node long, grams array<long>")
    return picked.join(nodes.select("node"), "node", "left_semi").dropDuplicates(["node"])


def _sketches(sets: DataFrame) -> DataFrame:
    """node, number of n-grams, and how many of them lie in each of ``_BINS`` equal fragments of their order."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            grams = [s.values.to_numpy().view(np.uint64) for s in b.column(1)]
            bins = [np.minimum(np.bincount((g >> np.uint64(56)).astype(np.int64), minlength=_BINS), 255).astype(np.uint8).tobytes() for g in grams]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array([len(g) for g in grams], pa.int64()), pa.array(bins, pa.binary())], ["node", "n", "sketch"])

    return sets.select("node", "grams").mapInArrow(count, "node long, n long, sketch binary")


def near_edges(size: np.ndarray, sketch: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """A spanning forest over all pairs of sets that can link, as far as their sketches tell.

    Sets differ in at least as many n-grams as their sketches do, and linked ones in
    at most (100 - percent) / (100 + percent) of the sum of their sizes.
    """
    sketch, left, edges = sketch.astype(np.int16), np.arange(len(size)), []
    while len(left) > 1:
        root, left = int(left[0]), left[1:]
        front = [root]
        while front and len(left):
            v = front.pop()
            apart = np.abs(sketch[left] - sketch[v]).sum(1, dtype=np.int64)
            near = (100 + percent) * apart <= (100 - percent) * (size[left] + size[v])
            found, left = left[near].tolist(), left[~near]
            front += found
            edges += [(root, w) for w in found]
    return edges


def _near_pairs(rare: DataFrame, sets: DataFrame, percent: int, block: int) -> DataFrame:
    """Edges a, b among the texts of each n-gram that can link; an n-gram of over ``block`` texts joins them all."""
    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for texts in b.column(0):
                node, size = (texts.values.field(c).to_numpy() for c in ("node", "n"))
                sketch = np.frombuffer(b"".join(texts.values.field("sketch").to_pylist()), np.uint8).reshape(len(node), _BINS)
                edges = np.array(near_edges(size, sketch, percent), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([pa.array(node[edges[:, 0]]), pa.array(node[edges[:, 1]])], ["a", "b"])

    held = rare.groupBy("gram").agg(F.count("*").alias("df"), F.min("node").alias("head")).where("df > 1")
    joined = rare.join(held.where(F.col("df") > block), "gram").select(F.col("node").alias("a"), F.col("head").alias("b"))
    few = rare.join(held.where(F.col("df") <= block), "gram", "left_semi")
    # many n-grams have the same texts, which are compared once
    groups = few.groupBy("gram").agg(F.sort_array(F.collect_list("node")).alias("nodes")).groupBy("nodes").agg(F.min("gram").alias("gram"))
    members = groups.select("gram", F.explode("nodes").alias("node")).join(_sketches(sets), "node")
    texts = members.groupBy("gram").agg(F.collect_list(F.struct("node", "n", "sketch")).alias("texts")).select("texts")
    return texts.mapInArrow(connect, "a long, b long").unionByName(joined)


def _cells(sets: DataFrame, percent: int, block: int, block_grams: int) -> DataFrame:
    """node and cell of every text that shares one of its rarest n-grams with another.

    In a large collection, n-grams that unrelated texts share by chance chain most
    cells into one.  Cells too large for a block are therefore formed anew from those
    pairs only whose sketches allow a link.
    """
    grams = sets.select("node", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    often = grams.groupBy("gram").agg(F.count("*").alias("df")).where("df > 1")
    # a partner has at least percent % of the n-grams, so one of the rarest n - ceil(percent %) + 1 is shared
    alone = F.col("n") - F.size("order")
    reach = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - alone
    rare = (grams.join(often, "gram").groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("df", "gram"))).alias("order"))
            .where(reach > 0).select("node", F.explode(F.slice("order", F.lit(1), reach.cast("int"))).alias("g")).select("node", "g.gram").checkpoint())
    heads = rare.groupBy("gram").agg(F.min("node").alias("head"), F.max("node").alias("last")).where("head <> last")
    cells = connected_components(rare.join(heads, "gram").select(F.col("node").alias("a"), F.col("head").alias("b")))
    sized = cells.join(sets.select("node", F.size("grams").alias("n")), "node").groupBy("component").agg(F.count("*").alias("texts"), F.sum("n").alias("grams"))
    large = sized.where((F.col("texts") > block) | (F.col("grams") > block_grams)).select("component").checkpoint()
    if large.isEmpty():
        return cells
    mixed = cells.join(large, "component").select("node")
    anew = connected_components(_near_pairs(rare.join(mixed, "node"), sets.join(mixed, "node"), percent, block))
    return cells.join(large, "component", "left_anti").unionByName(anew)


def _forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Edges from one member of each connected group to all its others."""
    left, edges = np.ones(len(linked), bool), []
    for root in range(len(linked)):
        if left[root]:
            left[root], front = False, [root]
            while len(front):
                front = np.flatnonzero(linked[front].any(0) & left)
                left[front] = False
                edges += [(root, v) for v in front.tolist()]
    return edges


def link_sets(sets: list[np.ndarray], percent: int, width: int = 4096) -> list[tuple[int, int]]:
    """A spanning forest of the links among sets, with overlaps counted per fragment of ``width`` n-grams and summed."""
    size = np.array([len(s) for s in sets])
    gram, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
    distinct, column, df = np.unique(gram, return_inverse=True, return_counts=True)
    place = np.cumsum(df > 1) - 1
    owner, column = owner[df[column] > 1], place[column[df[column] > 1]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(place[-1]) + 1 if len(place) else 0, width):
        here = slice(*np.searchsorted(column, [low, low + width]))
        fragment = np.zeros((len(sets), width), np.float32)
        fragment[owner[here], column[here] - low] = 1
        overlap += fragment @ fragment.T
    union = size[:, None] + size[None, :] - overlap
    return _forest(100 * overlap.astype(np.float64) >= percent * union)


def similar_groups(docs: DataFrame, percent: int = 80, size: int = 5, fragment_grams: int = 4_000_000, block: int = 1024,
                   block_grams: int = 2_000_000) -> DataFrame:
    """doc_id, number of distinct n-grams, and the smallest doc_id reachable over links.

    Two documents link when 100 * intersection >= percent * union of their n-gram sets.
    """
    work_dir(docs.sparkSession)
    profiles = _profiles(docs, size).checkpoint()
    total = profiles.agg(F.sum("n")).first()[0] or 0
    classes = profiles.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.first("n").alias("n"), F.count("*").alias("rows"))
    common = _in_common(docs, size, 1 + total // fragment_grams)
    possible = (classes.join(common, F.col("node").bitwiseAND(F.lit(0xFFFFFFFF)) == F.col("ref"))
                .where(F.col("in_common") * 100 >= F.col("n") * percent).select("node").checkpoint())
    sets = _sets_of(docs, possible, size).checkpoint()
    cells = _cells(sets, percent, block, block_grams).join(sets, "node")
    shape = cells.groupBy("component").agg(F.greatest(F.ceil(F.count("*") / block), F.ceil(F.sum(F.size("grams")) / block_grams)).cast("int").alias("blocks"))
    # block x of a cell meets every other block y once, in the task of (smaller, larger)
    mine = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (cells.join(shape, "component").withColumn("x", mine).withColumn("y", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("component", F.least("x", "y").alias("low"), F.greatest("x", "y").alias("high"), "node", "grams"))

    def link(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        edges = np.array(link_sets([s.values.to_numpy() for s in table.column("grams")], percent), np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[edges[:, 0]], "b": nodes[edges[:, 1]]})

    links = dealt.groupBy("component", "low", "high").applyInArrow(link, "a long, b long")
    joined = connected_components(links)
    groups = classes.join(joined, "node")
    least = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = groups.join(least, "component").select("node", "component_id")
    # copies of one text may be a third of all rows: its class is copied to as many salts
    salts = 32
    told = (classes.join(linked, "node", "left").where("rows > 1 or component_id is not null")
            .select("node", F.coalesce("component_id", "first_id").alias("component_id"), F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt")))
    return (profiles.withColumn("salt", F.coalesce(F.pmod(F.hash("doc_id"), F.lit(salts)), F.lit(0))).join(told, ["node", "salt"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))
