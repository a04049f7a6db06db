"""Exact de-duplication by merging sorted digest runs along a tree.

Every batch of digests is sorted once and becomes a run; a run holds each digest
once, with the best document id seen and the number of rows.  Then tasks trade
runs in rounds: those whose numbers differ in a single digit send each other the
digests that belong to that digit, as sorted pieces, and merge what arrives.
After the last round each task owns one range of digests.  A merge reads pieces
by their first digest and holds only what later pieces can still reach.  Copies
collapse in every round, so even a text that makes up a third of all rows reaches
a merge as at most one entry per run.

Texts are equal when they are identical after lower-casing A-Z; null counts as
empty.  Texts of any length are digested whole.  A second, independent hash is
carried along and must agree within every merged entry.  Rows that repeat a
doc_id each count towards the group and share its verdict; a null doc_id is kept
only where no other id is in its group.  Extra columns are ignored and an empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sonarch.session import checkpointed

# Entries in a piece: what a merge holds in memory for each run that it reads.
PIECE = 256
Batches = Iterator[pa.RecordBatch]


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id, SHA-256 of the normalised text, and its CRC-32 and length as a second check."""

    def digest(batches: Batches) -> Batches:
        for b in batches:
            texts = [(t.as_buffer().to_pybytes() if t.is_valid else b"").lower() for t in b.column(1)]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()),
                 pa.array([zlib.crc32(t) << 31 ^ len(t) for t in texts], pa.int64())], ["doc_id", "digest", "proof"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(digest, f"doc_id {kind}, digest binary, proof long")


def _keys(entries: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(entries["digest"].to_pylist()), "S32")


def _places(ids: pa.ChunkedArray, keep: str) -> np.ndarray:
    """Row numbers from the best id to the worst, nulls last; structs compare field by field."""
    table = pa.table({"id": ids})
    while any(pa.types.is_struct(f.type) for f in table.schema):
        table = table.flatten()
    table = table.rename_columns([str(k) for k in range(table.num_columns)])
    order = "descending" if keep == "largest" else "ascending"
    return pc.sort_indices(table, [(c, order) for c in table.column_names], null_placement="at_end").to_numpy()


def merge_entries(entries: pa.Table, keep: str = "largest") -> pa.Table:
    """One entry per digest in the order of digests, from sorted runs laid end to end.

    The stable sort of byte strings looks for sorted stretches and merges them.
    """
    if not entries.num_rows:
        return entries
    keys = _keys(entries)
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.concatenate([[True], keys[order][1:] != keys[order][:-1]]))
    proofs = entries["proof"].to_numpy()[order]
    if (np.minimum.reduceat(proofs, starts) != np.maximum.reduceat(proofs, starts)).any():
        raise ValueError("two different texts share a digest")
    places = _places(entries["keep_id"], keep)
    rank = np.empty_like(places)
    rank[places] = np.arange(len(places), dtype=places.dtype)
    best = entries.take(places[np.minimum.reduceat(rank[order], starts)])
    sizes = np.add.reduceat(entries["group_size"].to_numpy()[order], starts)
    return best.set_column(best.schema.get_field_index("group_size"), "group_size", pa.array(sizes))


def _pieces(entries: pa.Table, run: int, stride: int, base: int, runs: int) -> Batches:
    """Cut a sorted run into pieces, each for the run that differs in the digit of ``stride``."""
    if not entries.num_rows:
        return
    owner = _keys(entries).view(">u4")[::8].astype(np.int64) * runs >> 32
    to = run + (owner // stride % base - run // stride % base) * stride
    ends = np.flatnonzero(np.diff(to)) + 1
    cuts = np.union1d(np.arange(0, len(to), PIECE), ends)
    values = pa.StructArray.from_arrays([c.combine_chunks() for c in entries.columns], entries.column_names)
    pieces = pa.ListArray.from_arrays(pa.array(np.append(cuts, len(to)), pa.int32()), values)
    yield pa.RecordBatch.from_arrays([pa.array(to[cuts]), entries["digest"].take(cuts).combine_chunks(), pieces], ["run", "first", "entries"])


def _merge_pieces(batches: Batches, keep: str, send: Callable[[pa.Table, int], Batches]) -> Batches:
    """Merge pieces that arrive by run and first digest; pass on what no later piece can reach."""
    held, current = None, None
    for b in batches:
        numbers = b.column("run").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1), len(numbers)]
        for low, high in zip(cuts[:-1], cuts[1:]):
            if low == high:
                continue
            if held is not None and current != numbers[low]:
                yield from send(held, current)
                held = None
            current = int(numbers[low])
            arrived = pa.Table.from_struct_array(b.column("entries").slice(low, high - low).flatten())
            merged = merge_entries(arrived if held is None else pa.concat_tables([held, arrived]), keep)
            final = int(np.searchsorted(_keys(merged), np.bytes_(b.column("first")[high - 1].as_py())))
            yield from send(merged.slice(0, final), current)
            held = merged.slice(final)
    if held is not None:
        yield from send(held, current)


def merge_runs(digests: DataFrame, base: int = 8, keep: str = "largest") -> DataFrame:
    """One row per distinct digest: the id that stays and the number of rows.

    ``base`` is the number of runs that meet in a merge; the rounds follow from
    it and the session's shuffle partitions.
    """
    wanted = max(2, int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rounds = max(1, math.ceil(math.log(wanted, base) - 1e-9))
    base = max(2, math.ceil(wanted ** (1 / rounds) - 1e-9))
    runs = base**rounds
    strides = [base**k for k in reversed(range(rounds))]
    kind = digests.schema["doc_id"].dataType.simpleString()
    entry = f"keep_id {kind}, digest binary, proof long, group_size long"
    piece = f"run long, first binary, entries array<struct<keep_id: {kind}, digest: binary, proof: long, group_size: long>>"

    def first_runs(batches: Batches) -> Batches:
        for b in batches:
            own = pa.table([b["doc_id"], b["digest"], b["proof"], pa.array(np.ones(len(b), np.int64))], ["keep_id", "digest", "proof", "group_size"])
            if len(b):
                yield from _pieces(merge_entries(own, keep), b["part"][0].as_py() % runs, strides[0], base, runs)

    def round_of(stride: int | None) -> Callable[[Batches], Batches]:
        def send(entries: pa.Table, run: int) -> Batches:
            return iter(entries.to_batches()) if stride is None else _pieces(entries, run, stride, base, runs)

        return lambda batches: _merge_pieces(batches, keep, send)

    sent = digests.withColumn("part", F.spark_partition_id()).mapInArrow(first_runs, piece)
    for stride in [*strides[1:], None]:
        arrived = sent.repartitionById(runs, F.col("run").cast("int")).sortWithinPartitions("run", "first")
        sent = arrived.mapInArrow(round_of(stride), piece if stride else entry)
    return sent.select("digest", "keep_id", "group_size")


def dedup_exact(docs: DataFrame, keep: str = "largest", share: int = 1000) -> DataFrame:
    """One row per document: keep_id, group_size, whether it is the one kept, and the digest of its text.

    Only groups of two rows or more travel back to the documents.  Those that hold
    at least one row in ``share`` are at most ``share`` groups: they are broadcast,
    so that a very common text is not gathered in one task.
    """
    digests = checkpointed(text_digests(docs))
    groups = checkpointed(merge_runs(digests, keep=keep).where("group_size > 1"))
    common = F.col("group_size") * share >= digests.count()
    large, small = F.broadcast(groups.where(common)), groups.where(~common)
    rest = digests.join(large.select("digest"), "digest", "left_anti").join(small, "digest", "left")
    out = digests.join(large, "digest").unionByName(rest)
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return out.select("doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                      F.col("doc_id").eqNullSafe(keep_id).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
