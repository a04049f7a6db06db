"""Removal of long passages that occur more than once, by collection-wide suffix order.

Every ``length``-byte window of a text is assigned the smallest hash among the
``GRAM``-byte strings in it.  Neighbouring windows share that string as their
anchor, which cuts a text into short segments, and equal windows of any two texts have the
same anchor.  So only segments with a common anchor can repeat each other:

1. Segments that are equal as a whole are counted; all their windows repeat.
2. Different segments with one anchor, the edges of repeated passages, are put
   in one suffix order (``collection_bwt``), whose common prefixes show which
   windows occur twice.
3. An anchor with more different segments than fit a task has its windows
   hashed and counted one by one instead, which gives the same answer.

Windows never cross texts, and all are judged on the input.  A null text is
empty; texts shorter than a window lose nothing.  Rows that repeat a doc_id are
separate documents; extra columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sonarch.llm.collection_bwt import repeated_prefixes
from sonarch.llm.textbytes import Words, byte_slices, mix
from sonarch.session import run_dir, work_dir

GRAM = 100
_SLOTS = 1 << 26


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    return np.minimum(x[: len(x) - (width - size)], x[width - size :]) if width > size else x


def segments(column: pa.Array, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes]]:
    """Row, first window, number of windows, anchor and content hash of each segment, and the text, per long enough text."""
    hasher, width = Words((), fold_case=False), length - GRAM + 1
    for first, last, data, offsets in byte_slices(column):
        if len(data) < length:
            continue
        starts, sums = np.arange(len(data) - GRAM + 1), hasher.sums(data)
        grams = hasher.between(sums, starts, starts + GRAM)
        raw = data.tobytes()
        for d in np.flatnonzero(np.diff(offsets) >= length).tolist():
            low, high = int(offsets[d]), int(offsets[d + 1])
            anchors = _sliding_min(grams[low : high - GRAM + 1], width)
            # a segment also ends with the anchor's own place, so that it never holds two equal windows
            ends = (anchors[1:] != anchors[:-1]) | (grams[low : low + len(anchors) - 1] == anchors[:-1])
            cut = np.concatenate([[0], np.flatnonzero(ends) + 1, [len(anchors)]])
            begin, n = cut[:-1], np.diff(cut)
            content = hasher.between(sums, low + begin, low + begin + n + length - 1) + mix(n.astype(np.uint64))
            yield first + d, begin, n, anchors[begin].view(np.int64), content.view(np.int64), raw[low:high]


def _stored(table: DataFrame, name: str) -> DataFrame:
    """The table, written to the shared work folder; compressed columns take a third of a checkpoint's rows."""
    path = run_dir(table.sparkSession, name)
    table.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return table.sparkSession.read.parquet(path)


def _bits(anchors: DataFrame) -> np.ndarray:
    """Bitmap of fixed size with the slots of a table of anchors."""
    bucket = 1 << 15
    slot = F.pmod("anchor", F.lit(_SLOTS))
    found = (anchors.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / bucket).alias("bucket"))
             .agg(F.bitmap_construct_agg(F.col("slot") % bucket).alias("bits")).collect())
    out = np.zeros(_SLOTS // 8, np.uint8)
    for k, bits in found:
        out[k * bucket // 8 :][: len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def _in(bits: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    at = anchors % _SLOTS
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _anchors(texts: DataFrame, length: int) -> DataFrame:
    """Anchors that occur more than once, and whether in different segments."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [(a, c) for _, _, _, a, c, _ in segments(b.column(0), length)]
            if found:
                anchor, content = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(content)], ["anchor", "content"])

    return (texts.select("text").mapInArrow(find, "anchor long, content long").groupBy("anchor")
            .agg(F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("mixed")).where("n > 1").select("anchor", "mixed"))


def _candidates(texts: DataFrame, anchors: DataFrame, length: int) -> DataFrame:
    """Segments whose anchor may occur elsewhere, with their bytes where it may do so in a different segment.
    A partition gives the bytes of equal segments once.

    Two bitmaps of fixed size do the choosing; a segment let through in error has no partner and changes nothing.
    """
    share = texts.sparkSession.sparkContext.broadcast
    repeated, mixed = share(_bits(anchors)), share(_bits(anchors.where("mixed")))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for b in batches:
            keys = b.column(1).to_numpy()
            key, columns, strings = [], [], []
            for row, begin, n, anchor, content, text in segments(b.column(0), length):
                here = np.flatnonzero(_in(repeated.value, anchor))
                if len(here):
                    columns.append((begin[here], n[here], anchor[here], content[here]))
                    key.append(np.full(len(here), keys[row]))
                    for s, m, c, different in zip(begin[here].tolist(), n[here].tolist(), content[here].tolist(), _in(mixed.value, anchor[here])):
                        strings.append(text[s : s + m + length - 1] if different and c not in sent else None)
                        if different:
                            sent.add(c)
            if key:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(key)), *(pa.array(np.concatenate(c)) for c in zip(*columns)),
                                                  pa.array(strings, pa.binary())], ["key", "begin", "n", "anchor", "content", "bytes"])

    return texts.select("text", "key").mapInArrow(pick, "key long, begin long, n long, anchor long, content long, bytes binary")


def _runs(flags: np.ndarray) -> np.ndarray:
    """Start and end of each run of true values."""
    return np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8))).reshape(-1, 2)


def _edge_repeats(found: DataFrame, kinds: DataFrame, length: int, task_bytes: int, most: int) -> DataFrame:
    """anchor, content and the range (low, high) of windows of a segment that occur in another one."""
    size = (kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum(F.col("n") + length - 1).alias("size"))
            .where("kinds > 1").checkpoint())
    tasks = 1 + (size.where(F.col("kinds") <= most).agg(F.sum("size")).first()[0] or 0) // task_bytes
    edges = found.where("bytes is not null").select("anchor", "content", "bytes")
    shape = "anchor long, content long, low long, high long"

    def order(table: pa.Table) -> pa.Table:
        table = table.take(pa.array(np.unique(table.column("content").to_numpy(), return_index=True)[1]))
        strings = table.column("bytes").to_pylist()
        found = [(k, *r) for k, flags in enumerate(repeated_prefixes(strings, length)) for r in _runs(flags).tolist()]
        at = np.array(found, np.int64).reshape(-1, 3)
        who = pa.array(at[:, 0])
        return pa.table([table.column("anchor").take(who), table.column("content").take(who), pa.array(at[:, 1]), pa.array(at[:, 2])],
                        ["anchor", "content", "low", "high"])

    few = edges.join(size.where(F.col("kinds") <= most).select("anchor"), "anchor")
    ordered = few.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(tasks)).alias("task")).applyInArrow(order, shape)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Words((), fold_case=False)
        for b in batches:
            for row, text in enumerate(b.column(2).to_pylist()):
                at = np.arange(len(text) - length + 1)
                own = hasher.hashes(np.frombuffer(text, np.uint8), at, at + length).view(np.int64)
                yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array([row] * len(at))), b.column(1).take(pa.array([row] * len(at))),
                                                  pa.array(at), pa.array(own)], ["anchor", "content", "low", "window"])

    many = edges.join(size.where(F.col("kinds") > most).select("anchor"), "anchor").dropDuplicates(["anchor", "content"])
    hashed = many.select("anchor", "content", "bytes").mapInArrow(windows, "anchor long, content long, low long, window long")
    twice = hashed.groupBy("window").agg(F.count("*").alias("times")).where("times > 1")
    counted = hashed.join(twice, "window").select("anchor", "content", "low", (F.col("low") + 1).alias("high"))
    return ordered.unionByName(counted)


def _joined(ranges: str) -> Column:
    """Sorted ranges with those that touch or overlap made one."""

    def add(done: Column, r: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["low"].alias("low"), F.greatest(last["high"], r["high"]).alias("high"))
        return F.when(r["low"] <= last["high"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(r)))

    return F.aggregate(ranges, F.slice(ranges, 1, 1), add)


def repeated_bytes(texts: DataFrame, length: int = 200, task_bytes: int = 1_000_000, most: int = 2000) -> DataFrame:
    """``key`` of each text that shares a window with any other place, and the byte ranges of its windows."""
    work_dir(texts.sparkSession)
    found = _stored(_candidates(texts, _stored(_anchors(texts, length), "anchors"), length), "segments")
    kinds = found.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.max("n").alias("n"))
    kinds = _stored(kinds, "kinds")
    whole = kinds.where("copies > 1").select("anchor", "content", F.lit(0).cast("long").alias("low"), F.col("n").alias("high"))
    marks = whole.unionByName(_edge_repeats(found, kinds, length, task_bytes, most))
    ranges = found.drop("bytes", "n").join(marks, ["anchor", "content"]).select(
        "key", F.struct((F.col("begin") + F.col("low")).alias("low"), (F.col("begin") + F.col("high") + length - 1).alias("high")).alias("range"))
    return ranges.groupBy("key").agg(F.array_sort(F.collect_set("range")).alias("ranges")).withColumn("ranges", _joined("ranges"))


def remove_repeats(docs: DataFrame, length: int = 200, salts: int = 8, with_text: bool = False, **limits: int) -> DataFrame:
    """Each document's size, the bytes and spans removed, and the digest of what is left.

    ``with_text`` adds ``kept_text``; a character that lost some of its bytes is left out of it.
    """
    texts = docs.withColumn("key", F.xxhash64("text"))
    ranges = repeated_bytes(texts, length, **limits).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    # copies of one text may be a third of all rows, so they meet its ranges in several places
    joined = texts.select("doc_id", "text", "key", F.coalesce(F.pmod(F.hash("doc_id"), F.lit(salts)), F.lit(0)).alias("salt")).join(ranges, ["key", "salt"], "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                b = batch.slice(low, 1000)
                out = []
                for text, ranges in zip(b.column(1), b.column(2)):
                    text = text.as_buffer().to_pybytes() if text.is_valid else b""
                    kept, at, removed, spans = [], 0, 0, 0
                    if ranges.is_valid:
                        own = np.stack([ranges.values.field(k).to_numpy() for k in (0, 1)], 1)
                        own = own[np.argsort(own[:, 0])]
                        end = np.maximum.accumulate(own[:, 1])
                        fresh = np.concatenate([[True], own[1:, 0] > end[:-1]])
                        stop = end[np.append(np.flatnonzero(fresh)[1:] - 1, len(own) - 1)]
                        for start, stop in zip(own[fresh, 0].tolist(), stop.tolist()):
                            kept.append(text[at:start])
                            at, removed, spans = stop, removed + stop - start, spans + 1
                    rest = b"".join([*kept, text[at:]])
                    out.append((len(text), removed, spans, hashlib.sha256(rest).hexdigest(), rest.decode("utf-8", "ignore") if with_text else None))
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
                yield pa.RecordBatch.from_arrays([b.column(0), *(pa.array(c, k) for c, k in zip(zip(*out), kinds))],
                                                 ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    done = joined.select("doc_id", "text", "ranges").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")
    return done if with_text else done.drop("kept_text")
