"""Best-fit packing of tokenised documents into sequences of fixed length.

Documents are cut into pieces of at most one sequence.  The packing is planned
on the histogram of piece lengths alone: going from long to short, all pieces
of one length are put at once into the fullest sequences that still have room.
The plan has a row per (length, range of ranks), so its size depends on the
sequence length and not on the data.  Each piece then takes the slot that the
plan gives to its rank among the pieces of its length.

A null text is empty; an empty text is a single end token.  Ties and repeated
rows get slots of their own, extra columns are ignored, and an empty table
gives no pieces.
"""

from __future__ import annotations

import os
import struct
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sonarch.session import work_dir


class WordEncoder(dict):
    """Token ids, as little-endian 32-bit bytes, of words between white space.

    It serves tokenizers that drop white space, lower-case, and mark the end of
    each run of letters, so that a text's ids are its words' ids in a row.  A
    word is encoded when it is first seen and remembered until ``max_words``
    are known.  Latin words, apart from the marks behind them, go straight to
    the tokenizer's merges; all others take its full path.
    """

    MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"

    def __init__(self, tokenizer_file: str, max_words: int = 600_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.max_words, self.latin = Tokenizer.from_file(tokenizer_file), max_words, {}
        self.specials = tuple(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        # byte-level vocabularies write a byte that has no visible character as one from 256 on
        hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
        self.visible = {b: 256 + k for k, b in enumerate(hidden)}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > self.max_words:
            self.clear()
            self.latin.clear()
        text = word.decode("utf-8", "replace")
        stem = text.rstrip(self.MARKS)
        if stem.isalpha() and max(stem) < "\u0250" and "\u0130" not in stem and not text.endswith(self.specials):
            ids = self._merge(stem.lower()) + (self._merge(text[len(stem):]) if len(stem) < len(text) else b"")
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def _merge(self, run: str) -> bytes:
        ids = self.latin.get(run)
        if ids is None:
            shown = run if run.isascii() else run.encode().decode("latin-1").translate(self.visible)
            found = [t.id for t in self.tokenizer.model.tokenize(shown)]
            ids = self.latin[run] = struct.pack(f"<{len(found)}I", *found)
        return ids

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


def cut_pieces(docs: DataFrame, tokenizer_file: str, length: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts and cut them; ``rank`` numbers the pieces of one length within their ``part``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = WordEncoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        part, seen = TaskContext.get().partitionId(), np.zeros(length + 1, np.int64)
        for b in batches:
            for low in range(0, b.num_rows, 512):
                rows = b.slice(low, 512)
                texts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in rows.column(1)]
                of, piece, start, size, crc, ids = [], [], [], [], [], []
                for d, text in enumerate(texts):
                    tokens = encoder.encode(text) + end
                    for k, at in enumerate(range(0, len(tokens), 4 * length)):
                        own = tokens[at : at + 4 * length]
                        of.append(d), piece.append(k), start.append(at // 4), size.append(len(own) // 4), crc.append(zlib.crc32(own))
                        ids.append(own if with_ids else None)
                rank = []
                for s in size:
                    rank.append(seen[s])
                    seen[s] += 1
                arrays = [rows.column(0).take(pa.array(of, pa.int64())), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, size, crc)),
                          pa.array([part] * len(of), pa.int32()), pa.array(rank, pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, part int, rank long, ids binary")


def plan_best_fit(histogram: dict[int, int], capacity: int) -> tuple[np.ndarray, int]:
    """Best-fit decreasing over counts.

    Returns rows (length, first rank, pieces per sequence, first sequence, offset) and the number of sequences.
    A group of neighbouring sequences that are equally full is handled as one.
    """
    free: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room left: (first sequence, how many)
    rooms: list[int] = []  # the rooms that occur, ascending
    rows, opened = [], 0

    def put(room: int, first: int, n: int) -> None:
        if n and room:
            if not free[room]:
                rooms.insert(bisect_left(rooms, room), room)
            free[room].append((first, n))

    for size in sorted(histogram, reverse=True):
        rank, left = 0, histogram[size]
        while left:
            at = bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms[at]
                first, n = free[room].pop()
                if not free[room]:
                    rooms.pop(at)
            else:
                room, first, n = capacity, opened, -(-left // (capacity // size))
                opened += n
            each = min(room // size, left)
            full = min(n, left // each)
            rows.append((size, rank, each, first, capacity - room))
            put(room - each * size, first, full)
            put(room, first + full, n - full)
            rank, left = rank + full * each, left - full * each
    return np.array(sorted(rows), np.int64).reshape(-1, 5), opened


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """One row per piece with its sequence and its place there; ``with_ids`` adds the token ids."""
    work_dir(docs.sparkSession)
    pieces = cut_pieces(docs, tokenizer_file, length, end_id, with_ids).checkpoint()  # fixes the ranks
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    plan, _ = plan_best_fit({r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("n")).collect()}, length)
    keys = plan[:, 0] << 48 | plan[:, 1]

    def take_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            size, rank = b.column("length").to_numpy(), b.column("rank").to_numpy()
            _, first_rank, each, first, offset = plan[np.searchsorted(keys, size << 48 | rank, "right") - 1].T
            place = rank - first_rank
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:5], pa.array(first + place // each), pa.array(offset + place % each * size), *b.columns[6:]],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "ids"])

    ranked = pieces.join(offsets, ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("base")).alias("rank"), "ids")
    kind = docs.schema["doc_id"].dataType.simpleString()
    out = ranked.mapInArrow(take_slots, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, "
                                        "sequence_id long, offset long, ids binary")
    return out if with_ids else out.drop("ids")


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from the pieces of ``pack_documents(..., with_ids=True)``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, p: F.concat(done, p["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))
