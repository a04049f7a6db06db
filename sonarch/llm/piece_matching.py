"""SentencePiece BPE encoding by suffix-array matching, and decoding.

The words of a batch that are new are written one after the other and their
suffixes sorted as deep as the longest piece.  A binary search for every piece
then gives all places where it occurs.  These edges are laid out by position,
and the best one is relaxed in all words at once, round after round, until no
two neighbours form a piece.  Characters without a piece become bytes.

The ids equal those of the sentencepiece library for BPE models without a
normaliser in which no piece continues after a space.  A null text has no ids,
like an empty one; extra columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import heapq
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_SPACE = "▁"
_WORD = re.compile(" *[^ ]+| +")


class PieceEncoder(dict):
    """Ids, as little-endian 32-bit bytes, of every word seen so far."""

    def __init__(self, model_file: str, max_words: int = 600_000, batch_chars: int = 500_000, long_word: int = 64):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        model = SentencePieceProcessor(model_file=model_file)
        self.max_words, self.batch_chars, self.long_word = max_words, batch_chars, long_word
        every = range(model.vocab_size())
        names = [model.id_to_piece(k) for k in every]
        self.byte_ids = {int(names[k][3:5], 16): k for k in every if model.is_byte(k)}
        special = [model.is_byte(k) or model.is_control(k) or model.is_unknown(k) for k in every]
        plain = [k for k in every if not special[k]]
        if any(_SPACE in names[k].lstrip(_SPACE) for k in plain):
            raise ValueError("a piece continues after a space")
        self.ids, self.score = np.array(plain), np.array([model.get_score(k) for k in every])
        self.depth = max(len(names[k]) for k in plain)
        self.size = np.array([len(names[k]) for k in plain])
        self.codes = np.array([[ord(c) for c in names[k].replace(_SPACE, " ").ljust(self.depth, "\0")] for k in plain])
        back = {k: b for b, k in self.byte_ids.items()}
        self.shown = [bytes([back[k]]) if k in back else b"" if special[k] else names[k].replace(_SPACE, " ").encode() for k in every]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        words = [_WORD.findall(" " + t.replace(_SPACE, " ")) if t else [] for t in texts]
        new = [w for w in set().union(*words) if w not in self]
        if len(self) + len(new) > self.max_words:
            self.clear()
            new = [*set().union(*words)]
        part, size = [], 0
        for w in new:
            part.append(w)
            size += len(w) + 1
            if size > self.batch_chars:
                self._learn(part)
                part, size = [], 0
        if part:
            self._learn(part)
        return [b"".join(map(self.__getitem__, w)) for w in words]

    def decode(self, ids: bytes) -> str:
        """The text of some ids, without the space that encoding puts in front."""
        return b"".join(map(self.shown.__getitem__, struct.unpack(f"<{len(ids) // 4}I", ids))).decode("utf-8", "replace")[1:]

    def _edges(self, text: np.ndarray) -> np.ndarray:
        """The piece (or -1) of each length that starts at each place of the text."""
        n = len(text)
        rank, depth = np.unique(text, return_inverse=True)[1], 1
        while depth < self.depth:  # order by twice as many characters
            behind = np.zeros(n, np.int64)
            behind[: max(n - depth, 0)] = rank[depth:] + 1
            key = rank * (n + 1) + behind
            order = np.argsort(key)
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.concatenate([[0], np.diff(key[order]) != 0]))
            depth *= 2
        suffixes = np.argsort(rank)
        padded = np.concatenate([text, np.full(self.depth, -1)])
        low, high = np.zeros(len(self.ids), np.int64), np.full(len(self.ids), n)

        def search(a: np.ndarray, b: np.ndarray, d: int, wanted: np.ndarray) -> np.ndarray:
            """First place in each range [a, b) whose suffix has at least the wanted character at depth d."""
            while (open_ := a < b).any():
                middle = (a + b) >> 1
                less = padded[suffixes[np.minimum(middle, n - 1)] + d] < wanted
                a, b = np.where(open_ & less, middle + 1, a), np.where(open_ & ~less, middle, b)
            return a

        for d in range(self.depth):  # narrow each piece's range by its next character
            live = np.flatnonzero((self.size > d) & (low < high))
            wanted = self.codes[live, d]
            low[live], high[live] = search(low[live], high[live], d, wanted), search(low[live], high[live], d, wanted + 1)
        count = np.maximum(high - low, 0)
        piece = np.repeat(np.arange(len(count)), count)
        place = suffixes[np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count) + low[piece]]
        table = np.full((n, self.depth), -1, np.int32)
        table[place, self.size[piece] - 1] = self.ids[piece]
        return table

    def _learn(self, words: list[str]) -> None:
        joined = "".join(w + "\n" for w in words)  # the last sign of each word is never looked at
        text = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        length = np.array([len(w) for w in words])
        begin = np.cumsum(length + 1) - length - 1
        text[begin + length] = 0x110000
        table = self._edges(text)
        short = length <= self.long_word
        in_short = np.repeat(short, length + 1)
        in_short[begin + length] = False
        start = np.flatnonzero(in_short)
        size, word = np.ones(len(start), np.int64), np.repeat(np.flatnonzero(short), length[short])
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while len(start):
            both = np.append(size[:-1] + size[1:], self.depth + 1)
            both[:-1][word[1:] != word[:-1]] = self.depth + 1
            piece = np.where(both <= self.depth, table[start, np.minimum(both, self.depth) - 1], -1)
            score = np.where(piece >= 0, self.score[piece], -np.inf)
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            many = np.diff(np.append(first, len(word)))
            best = np.repeat(np.maximum.reduceat(score, first), many)
            open_ = best > -np.inf
            done.append((start[~open_], size[~open_], word[~open_]))
            # the leftmost of the best pairs of each word
            at = np.minimum.reduceat(np.where(open_ & (score == best), np.arange(len(word)), len(word)), first)
            at = at[at < len(word)]
            size[at] += size[at + 1]
            open_[at + 1] = False
            start, size, word = start[open_], size[open_], word[open_]
        for w in np.flatnonzero(~short).tolist():
            done.append(self._merge_long(table, int(begin[w]), int(length[w]), w))
        start, size, word = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(start, kind="stable")
        start, size, word = start[order], size[order], word[order]
        ids = table[start, size - 1].astype(np.int64)
        cut = np.searchsorted(word, np.arange(len(words) + 1)).tolist()
        packed, unknown = ids.astype("<u4").tobytes(), np.bincount(word[ids < 0], minlength=len(words)) > 0
        for w, text_ in enumerate(words):
            low, high = cut[w], cut[w + 1]
            if unknown[w]:
                own = [[k] if k >= 0 else [self.byte_ids[b] for b in chr(int(text[s])).encode("utf-8", "replace")]
                       for k, s in zip(ids[low:high].tolist(), start[low:high])]
                self[text_] = np.array([k for ks in own for k in ks], "<u4").tobytes()
            else:
                self[text_] = packed[4 * low : 4 * high]

    def _merge_long(self, table: np.ndarray, begin: int, length: int, word: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same merges for one long word, with a queue of pairs."""
        size, before = [1] * length, [*range(-1, length - 1)]
        queue: list[tuple[float, int, int]] = []

        def offer(k: int) -> None:
            if k >= 0 and k + size[k] < length:
                both = size[k] + size[k + size[k]]
                if both <= self.depth and (piece := table[begin + k, both - 1]) >= 0:
                    heapq.heappush(queue, (-self.score[piece], k, both))

        for k in range(length):
            offer(k)
        while queue:
            _, k, both = heapq.heappop(queue)
            if size[k] and k + size[k] < length and size[k] + size[k + size[k]] == both:
                size[k + size[k]], size[k] = 0, both
                if k + both < length:
                    before[k + both] = k
                offer(k)
                offer(before[k])
        kept = np.flatnonzero(size)
        return begin + kept, np.array(size)[kept], np.full(len(kept), word)


def encode_pieces(docs: DataFrame, model_file: str, with_ids: bool = False) -> DataFrame:
    """doc_id, number of tokens, CRC-32 of the ids, and whether decoding gives the text back; ``with_ids`` adds the ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model_file)
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                b = batch.slice(low, 1000)
                texts = b.column(1).to_pylist()
                ids = encoder.encode(texts)
                same = [encoder.decode(i) == (t or "").replace(_SPACE, " ") for i, t in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays(
                    [b.column(0), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array([zlib.crc32(i) for i in ids], pa.int64()),
                     pa.array(same), pa.array(ids if with_ids else [None] * len(ids), pa.binary())],
                    ["doc_id", "n_tokens", "ids_crc32", "round_trip", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    out = docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, n_tokens long, ids_crc32 long, round_trip boolean, ids binary")
    return out if with_ids else out.drop("ids")
