"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A run of three letters is bound
into one vector by multiplying the letters' vectors, each rotated by its place;
a text is the sum of its runs, a language the sum of its texts' unit vectors,
and a text takes the language whose vector has the largest cosine with its own.

Text without any letter, empty or null, is ``und`` with score 0.  Equal cosines
go to the first language in alphabetical order.  Rows are judged one by one, so
repeated rows agree; extra columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"


class Profiles:
    """Turns texts into vectors; letters' vectors depend only on the letter and the seed."""

    def __init__(self, size: int = 1024, seed: int = 7, block: int = 256):
        self.size, self.seed, self.block = size, seed, block
        self.letter = np.array([chr(c).isalpha() for c in range(0x110000)])
        self.known: dict[int, np.ndarray] = {}

    def letters(self, codes: np.ndarray) -> np.ndarray:
        for c in codes.tolist():
            if c not in self.known:
                self.known[c] = np.random.default_rng((self.seed, c)).choice(np.array([-1, 1], np.int8), self.size)
        return np.stack([self.known[c] for c in codes.tolist()])

    def vectors(self, texts: list[str | None]) -> np.ndarray:
        """Unit vector of each text; all zeros without letters."""
        out = np.zeros((len(texts), self.size), np.float32)
        rows, codes, size = [], [], 0
        for row, text in enumerate(texts):
            c = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
            is_letter = self.letter[c]
            if is_letter.any():
                c = np.where(is_letter, c, 32)[is_letter | np.concatenate([[False], is_letter[:-1]])]
                rows.append(row)
                codes.append(np.concatenate([[32], c, [32]]).astype(np.uint32))
                size += len(c)
            if rows and (size > 1 << 20 or len(rows) >= self.block or row == len(texts) - 1):
                out[rows] = self._sum(codes)
                rows, codes, size = [], [], 0
        if rows:
            out[rows] = self._sum(codes)
        return out

    def _sum(self, codes: list[np.ndarray]) -> np.ndarray:
        text = np.repeat(np.arange(len(codes)), [len(c) - 2 for c in codes])
        seen = np.zeros(0x110000, bool)
        for c in codes:
            seen[c] = True
        alphabet = np.flatnonzero(seen)
        place = np.zeros(0x110000, np.int64)
        place[alphabet] = np.arange(len(alphabet))
        grams = np.concatenate([(place[c[:-2]] * len(alphabet) + place[c[1:-1]]) * len(alphabet) + place[c[2:]] for c in codes])
        if len(alphabet) ** 3 <= 1 << 22:
            there = np.zeros(len(alphabet) ** 3, bool)
            there[grams] = True
            distinct = np.flatnonzero(there)
            column = np.cumsum(there)[grams] - 1
        else:
            distinct, column = np.unique(grams, return_inverse=True)
        one = self.letters(alphabet)
        total = np.zeros((len(codes), self.size), np.float32)
        for low in range(0, len(distinct), 8192):
            part = distinct[low : low + 8192]
            a, b, c = part // len(alphabet) ** 2, part // len(alphabet) % len(alphabet), part % len(alphabet)
            bound = np.roll(one, 2, 1)[a] * np.roll(one, 1, 1)[b] * one[c]
            here = (column >= low) & (column < low + len(part))
            counts = np.bincount(text[here] * len(part) + column[here] - low, minlength=len(codes) * len(part))
            total += counts.reshape(len(codes), -1).astype(np.float32) @ bound.astype(np.float32)
        return total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)


def train_languages(docs: DataFrame, size: int = 1024) -> dict[str, np.ndarray]:
    """Sum the unit vectors of all texts of each non-null ``lang``; only these sums reach the driver."""

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiles, sums = Profiles(size), {}
        for b in batches:
            names = np.array(b.column(1).to_pylist(), object)
            vectors = profiles.vectors(b.column(0).to_pylist())
            for name in set(names.tolist()):
                sums[name] = sums.get(name, 0) + vectors[names == name].sum(0, dtype=np.float64)
        for name, v in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * size), pa.array(np.arange(size)), pa.array(v)], ["lang", "place", "value"])

    sums = (docs.where("lang is not null and text is not null").select("text", "lang")
            .mapInArrow(bundle, "lang string, place long, value double")
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("v")).select("lang", "v.value"))
    found = {name: np.array(v) for name, v in sums.collect()}
    return {name: v / np.linalg.norm(v) for name, v in sorted(found.items()) if np.any(v)}


def predict_language(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """doc_id, the predicted language of the whole text, and its cosine cut to 0..1."""
    names = [*prototypes]
    size = len(prototypes[names[0]]) if names else 1

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiles = Profiles(size)
        matrix = np.stack([prototypes[n] for n in names], 1) if names else np.zeros((size, 1))
        for b in batches:
            vectors = profiles.vectors(b.column(1).to_pylist())
            cosine = np.round(vectors @ matrix, 9)
            best = cosine.argmax(1)
            known = vectors.any(1) & bool(names)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([names[k] if ok else UNKNOWN for k, ok in zip(best, known)], pa.string()),
                 pa.array(np.where(known, np.clip(cosine.max(1), 0, 1), 0.0))], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
