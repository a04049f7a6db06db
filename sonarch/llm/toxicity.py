"""Toxicity by multiple-instance learning.

A document is a bag of sentences.  Each sentence gets a probability from the
words in it and their beginnings, which stand for the stems of inflected words,
and the document's is the noisy-or of its sentences': it is toxic
if at least one sentence is.  Only document labels are needed to train, and the
sentence scores then tell where the offending text is.

Null and empty texts, and texts without a telling word, get the leak
probability that the model learned for such documents.  Extra columns are
ignored, repeated rows score alike, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonarch.llm.textbytes import NOT_ALPHANUMERIC, Words, byte_slices

#: Beginnings of words, in bytes, that are features beside the whole words.
STEMS = (4, 5, 6)
CHANCE = 36
_STOPS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


def sentence_words(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of rows: first row, last row, feature hashes, their row and sentence, and the start and end byte of each word.

    The features of the words come first, in order, then those of their stems.
    """
    split = Words(NOT_ALPHANUMERIC)
    for first, last, data, offsets in byte_slices(column):
        starts, ends, bounds = split.split(data, offsets)
        row = np.repeat(np.arange(last - first), np.diff(bounds))
        stops = np.concatenate([[0], np.cumsum(_STOPS[data])])
        sentence = stops[starts] + row  # the row is added as a new text starts a new sentence
        long = [np.flatnonzero(ends - starts > k) for k in STEMS]
        sums = split.sums(data)
        stems = [split.between(sums, starts[w], starts[w] + k) + np.uint64(k) for k, w in zip(STEMS, long)]
        of = np.concatenate([np.arange(len(starts)), *long])
        yield (first, last, np.concatenate([split.between(sums, starts, ends), *stems]), row[of], sentence[of],
               starts - offsets[row], ends - offsets[row])


@dataclass
class Detector:
    """Word hashes in ascending order with their weights; bias of a sentence; leak of a document."""

    words: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float

    def sentences(self, hashes: np.ndarray, row: np.ndarray, sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, sentence and probability of every sentence with a telling word; a repeated word counts once."""
        at = np.searchsorted(self.words, hashes)
        hit = np.flatnonzero(self.words[np.minimum(at, len(self.words) - 1)] == hashes) if len(self.words) else np.zeros(0, int)
        pairs = np.unique(np.stack([sentence[hit], row[hit], at[hit]], 1), axis=0)
        if not len(pairs):
            return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        begin = np.flatnonzero(np.concatenate([[True], pairs[1:, 0] != pairs[:-1, 0]]))
        margin = self.bias + np.add.reduceat(self.weights[pairs[:, 2]], begin)
        return pairs[begin, 1], pairs[begin, 0], 1 / (1 + np.exp(-margin))

    def documents(self, n_rows: int, row: np.ndarray, p: np.ndarray) -> np.ndarray:
        clean = np.log1p(-self.leak) + np.bincount(row, np.log(np.maximum(1 - p, 1e-12)), n_rows)
        return 1 - np.exp(clean)


def _fit(bag: np.ndarray, sentence: np.ndarray, word: np.ndarray, labels: np.ndarray, n_words: int, steps: int = 400,
         rate: float = 0.1, shrink: float = 1e-4) -> tuple[np.ndarray, float, float]:
    """Adam on the noisy-or likelihood; word k occurs in sentence ``sentence`` of document ``bag``."""
    begin = np.flatnonzero(np.concatenate([[True], sentence[1:] != sentence[:-1]])) if len(sentence) else np.zeros(0, int)
    of, own = bag[begin], np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(sentence))))
    theta = np.concatenate([np.zeros(n_words), [-1.0, -4.0]])
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for t in range(1, steps + 1):
        sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        p = sigmoid(theta[-2] + (np.bincount(own, theta[word], len(begin)) if len(begin) else np.zeros(0)))
        leak = sigmoid(theta[-1])
        clean = np.exp(np.log1p(-leak) + np.bincount(of, np.log1p(-np.minimum(p, 1 - 1e-9)), len(labels)))
        # derivative of the loss by the log of the clean probability
        outer = np.where(labels == 1, clean / np.maximum(1 - clean, 1e-6), -1.0) / max(len(labels), 1)
        by_sentence = -outer[of] * p
        slope = np.concatenate([np.bincount(word, by_sentence[own], n_words), [by_sentence.sum(), -(outer * leak).sum()]])
        slope[:-2] += shrink * np.sign(theta[:-2])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta = theta - rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-8)
    return theta[:-2], float(theta[-2]), float(1 / (1 + np.exp(-theta[-1])))


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_words: int = 2048) -> Detector:
    """Fit on at most ``max_rows`` labelled documents, taken in the order of a hash of their ids.

    The ``max_words`` words and stems whose presence differs most between the two labels are the features,
    if they differ by more than chance among so many words would explain (a chi-square of ``CHANCE``).
    """
    chosen = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    picked = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select(F.xxhash64("doc_id").alias("bag"), "text", F.col("toxic").cast("long")))

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """In how many documents, and toxic ones, of this partition each feature occurs."""
        held, size = [], 0

        def count() -> pa.RecordBatch:
            word, bad = (np.concatenate(x) for x in zip(*held))
            distinct, at = np.unique(word, return_inverse=True)
            return pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(np.bincount(at)), pa.array(np.bincount(at, bad).astype(np.int64))], ["word", "n", "bad"])

        for b in batches:
            toxic = b.column(2).to_numpy(zero_copy_only=False)
            for first, _, hashes, row, _, _, _ in sentence_words(b.column(1)):
                order = np.lexsort((hashes, row))
                row, hashes = row[order], hashes[order]
                new = np.concatenate([[True], (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])])[: len(row)]
                held.append((hashes[new].view(np.int64), toxic[first + row[new]]))
                size += int(new.sum())
                if size > 4_000_000:
                    yield count()
                    held, size = [], 0
        if size:
            yield count()

    n, bad = chosen.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    expected = F.col("n") * ((bad + 1) / (n + 2))
    telling = (picked.mapInArrow(presence, "word long, n long, bad long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
               .withColumn("apart", (F.col("bad") - expected) ** 2 / expected).where(F.col("apart") > CHANCE)
               .orderBy(F.desc("apart"), "word").limit(max_words).select("word"))
    vocabulary = np.sort(np.array([w for (w,) in telling.collect()], np.int64).view(np.uint64))

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The telling words of each sentence."""
        for b in batches:
            ids = b.column(0).to_numpy(zero_copy_only=False)
            for first, _, hashes, row, sentence, _, _ in sentence_words(b.column(1)):
                hit = np.isin(hashes, vocabulary)
                rows = np.unique(np.stack([sentence[hit], row[hit], hashes[hit].view(np.int64)], 1), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(ids[first + rows[:, 1]]), pa.array(rows[:, 0]), pa.array(rows[:, 2])], ["bag", "sentence", "word"])

    got = picked.mapInArrow(bags, "bag long, sentence long, word long").toArrow()
    labelled = {k: v for k, v in chosen.select(F.xxhash64("doc_id"), "toxic").collect()}
    order = {k: i for i, k in enumerate(sorted(labelled))}
    bag = np.array([order[k] for k in got.column("bag").to_pylist()], np.int64)
    sentence, word = got.column("sentence").to_numpy(), got.column("word").to_numpy().view(np.uint64)
    sort = np.lexsort((word, sentence, bag))
    bag, sentence, word = bag[sort], sentence[sort], np.searchsorted(vocabulary, word[sort])
    apart = np.cumsum(np.concatenate([[0], (np.diff(bag) != 0) | (np.diff(sentence) != 0)])) if len(bag) else bag
    y = np.array([labelled[k] for k in order], np.int64)
    weights, bias, leak = _fit(bag, apart, word, y, len(vocabulary))
    return Detector(vocabulary, weights, bias, leak)


def score_toxicity(docs: DataFrame, model: Detector) -> DataFrame:
    """doc_id and the probability that the whole text is toxic."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = np.zeros(b.num_rows)
            for first, last, hashes, row, sentence, _, _ in sentence_words(b.column(1)):
                at, _, p = model.sentences(hashes, row, sentence)
                out[first:last] = model.documents(last - first, at, p)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(np.clip(out, 0, 1))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def offending_sentences(docs: DataFrame, model: Detector, threshold: float = 0.3) -> DataFrame:
    """Every sentence that scores at least ``threshold``: its first and last word's place in bytes, score and text."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = []
            for first, _, hashes, row, sentence, starts, ends in sentence_words(b.column(1)):
                for at, s, p in zip(*model.sentences(hashes, row, sentence)):
                    if p >= threshold:
                        low, high = np.searchsorted(sentence[: len(starts)], [s, s + 1])
                        begin, end = int(starts[low]), int(ends[high - 1])
                        text = b.column(1)[first + at].as_buffer().to_pybytes()[begin:end].decode("utf-8", "replace")
                        found.append((b.column(0)[first + at].as_py(), begin, end, float(p), text))
            names = ["doc_id", "start", "end", "score", "sentence"]
            kinds = [b.column(0).type, pa.int64(), pa.int64(), pa.float64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], kinds[k]) for k in range(5)], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(locate, f"doc_id {kind}, start long, end long, score double, sentence string")
