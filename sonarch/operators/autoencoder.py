"""Dense autoencoders trained data-parallel on Spark.

The network is tiny (a few hundred weights), so weights travel as one
``array<double>``.  Training runs in epochs: rows are dealt to shards of bounded
size by a hash of their id, each shard is streamed once in mini-batches for
Adam from the broadcast weights and moments, and Spark averages the results by
row count.  Encoding and loss evaluation are
``mapInPandas`` passes with the final weights.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class Net:
    """Layer widths and activations; ``code_layer`` is the index of the code output."""

    sizes: list[int]
    activations: list[str]
    code_layer: int

    def shapes(self):
        return [(self.sizes[i], self.sizes[i + 1]) for i in range(len(self.sizes) - 1)]

    def n_params(self) -> int:
        return sum(a * b + b for a, b in self.shapes())

    def init(self, seed: int) -> np.ndarray:
        rng = np.random.default_rng(seed)
        parts = []
        for a, b in self.shapes():
            bound = 1.0 / math.sqrt(a)
            parts += [rng.uniform(-bound, bound, a * b), rng.uniform(-bound, bound, b)]
        return np.concatenate(parts)

    def unpack(self, flat: np.ndarray):
        out, pos = [], 0
        for a, b in self.shapes():
            w = flat[pos:pos + a * b].reshape(a, b)
            pos += a * b
            bias = flat[pos:pos + b]
            pos += b
            out.append((w, bias))
        return out


def autoencoder_net(d: int) -> Net:
    """d-8-4-2-4-8-d: ReLU between layers, a linear 2-d code, a sigmoid output."""
    return Net([d, 8, 4, 2, 4, 8, d], ["relu", "relu", "linear", "relu", "relu", "sigmoid"], 3)


def small_autoencoder_net(d: int, hidden: int, code: int) -> Net:
    """d-hidden-code-hidden-d, the shape of each half of the ensemble."""
    return Net([d, hidden, code, hidden, d], ["relu", "linear", "relu", "sigmoid"], 2)


def _act(z, kind):
    if kind == "relu":
        return np.maximum(z, 0.0)
    if kind == "sigmoid":
        return 1.0 / (1.0 + np.exp(-z))
    return z


def forward(net: Net, flat: np.ndarray, x: np.ndarray):
    acts = [x]
    zs = []
    for (w, b), kind in zip(net.unpack(flat), net.activations):
        z = acts[-1] @ w + b
        zs.append(z)
        acts.append(_act(z, kind))
    return acts, zs


def encode(net: Net, flat: np.ndarray, x: np.ndarray) -> np.ndarray:
    a = x
    for i, ((w, b), kind) in enumerate(zip(net.unpack(flat), net.activations)):
        a = _act(a @ w + b, kind)
        if i + 1 == net.code_layer:
            return a
    return a


def loss_and_grad(net: Net, flat: np.ndarray, x: np.ndarray, weights: np.ndarray | None = None):
    """Mean of w * (x - y)^2 over all cells, and its gradient."""
    acts, zs = forward(net, flat, x)
    y = acts[-1]
    w = np.ones(x.shape[1]) if weights is None else weights
    cells = x.shape[0] * x.shape[1]
    diff = y - x
    loss = float((w * diff * diff).sum() / max(cells, 1))
    da = 2.0 * w * diff / max(cells, 1)
    grads = []
    layers = net.unpack(flat)
    for li in range(len(layers) - 1, -1, -1):
        kind = net.activations[li]
        if kind == "relu":
            dz = da * (zs[li] > 0)
        elif kind == "sigmoid":
            dz = da * acts[li + 1] * (1.0 - acts[li + 1])
        else:
            dz = da
        wmat, _ = layers[li]
        grads.append((acts[li].T @ dz, dz.sum(axis=0)))
        da = dz @ wmat.T
    grads.reverse()
    return loss, np.concatenate([np.concatenate([g.ravel(), gb]) for g, gb in grads])


@dataclass
class AdamConfig:
    lr: float = 0.01
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-8
    weight_decay: float = 1e-8
    batch_size: int = 128


def adam_step(net: Net, state: np.ndarray, batch: np.ndarray, cfg: AdamConfig) -> float:
    """One Adam step in place on ``state`` (weights, first and second moments, step count); returns the loss."""
    p, m, v = state[:-1].reshape(3, -1)
    loss, g = loss_and_grad(net, p, batch)
    g = g + cfg.weight_decay * p
    state[-1] += 1
    m[:] = cfg.beta1 * m + (1 - cfg.beta1) * g
    v[:] = cfg.beta2 * v + (1 - cfg.beta2) * g * g
    mhat, vhat = m / (1 - cfg.beta1 ** state[-1]), v / (1 - cfg.beta2 ** state[-1])
    p -= cfg.lr * mhat / (np.sqrt(vhat) + cfg.eps)
    return loss


@dataclass
class Block:
    """A named block of input columns with its own network."""

    name: str
    columns: list[str] = field(default_factory=list)
    net: Net | None = None


_SHARD_OUT = "block string, n_rows bigint, loss double, weights array<double>"


def _shard_trainer(spec, states_bc, cfg: AdamConfig):
    """mapInPandas function of one epoch: a partition is a shard, read once in mini-batches."""

    def run(frames):
        states = {name: np.array(states_bc.value[name]) for name, _, _ in spec}
        losses, n = dict.fromkeys(states, 0.0), 0
        for pdf in frames:
            for start in range(0, len(pdf), cfg.batch_size):
                rows = pdf.iloc[start:start + cfg.batch_size]
                n += len(rows)
                for name, columns, net in spec:
                    losses[name] += len(rows) * adam_step(net, states[name], rows[columns].to_numpy(dtype=float), cfg)
        if n:
            yield pd.DataFrame(
                [(name, n, losses[name] / n, state.tolist()) for name, state in states.items()],
                columns=["block", "n_rows", "loss", "weights"],
            )

    return run


def _average(results: DataFrame):
    """Row-weighted mean of the shard weights, reduced by Spark, and the epoch loss per block.

    Each shard's weights are exploded by position and summed per position, so
    the driver receives one vector per network whatever the shard count.
    """
    per_pos = results.select("block", "n_rows", F.posexplode("weights").alias("pos", "w")).groupBy("block", "pos").agg(
        (F.sum(F.col("w") * F.col("n_rows")) / F.sum("n_rows")).alias("w")
    )
    weights = {}
    for r in per_pos.collect():
        weights.setdefault(r.block, {})[r.pos] = r.w
    weights = {b: np.array([v[i] for i in range(len(v))]) for b, v in weights.items()}
    loss_rows = results.groupBy("block").agg((F.sum(F.col("loss") * F.col("n_rows")) / F.sum("n_rows")).alias("loss")).collect()
    return weights, {r.block: float(r.loss) for r in loss_rows}


def training_rows(df: DataFrame, id_col: str, columns: list[str], shards: int, shard_rows: int, seed: int) -> DataFrame:
    """Rows dealt to ``shards`` partitions, or to more where these would hold over ``shard_rows`` each, in a seeded order.

    Columns keep their types: Spark packs 0/1 indicators tightly as integers, but not as doubles.
    """
    shards = max(shards, -(-df.count() // shard_rows))
    return df.select(id_col, *columns).repartition(shards, id_col).sortWithinPartitions(F.xxhash64(id_col, F.lit(seed)), id_col)


def train(
    df: DataFrame,
    id_col: str,
    blocks: list[Block],
    epochs: int = 10,
    cfg: AdamConfig | None = None,
    seed: int = 0,
    shards: int = 8,
    shard_rows: int = 500_000,
):
    """Train one network per block on the same rows; returns (weights per block, loss rows).

    Rows are dealt to ``shards`` partitions, or to more where these would hold over
    ``shard_rows`` rows each, so that no task's work grows with the table.  Each epoch all
    shards go on from the same weights and optimiser state, and their results are
    averaged by row count.  Loss rows are ``(epoch, block, loss)``, the
    row-weighted mean training loss of the epoch.
    """
    cfg = cfg or AdamConfig()
    spark = df.sparkSession
    cols = [c for b in blocks for c in b.columns]
    data = training_rows(df, id_col, cols, shards, shard_rows, seed).persist()
    states = {}
    for i, b in enumerate(blocks):
        start = b.net.init(seed + i)
        states[b.name] = np.concatenate([start, np.zeros(2 * len(start) + 1)])
    spec = [(b.name, b.columns, b.net) for b in blocks]
    history = []
    try:
        for epoch in range(epochs):
            current = spark.sparkContext.broadcast({k: v.tolist() for k, v in states.items()})
            # One training pass per epoch: the small shard results are read twice below.
            results = data.mapInPandas(_shard_trainer(spec, current, cfg), _SHARD_OUT).persist()
            averaged, losses = _average(results)
            results.unpersist()
            current.unpersist()
            states.update(averaged)
            history += [(epoch + 1, b.name, losses[b.name]) for b in blocks if b.name in losses]
    finally:
        data.unpersist()
    return {name: state[: len(state) // 3] for name, state in states.items()}, history


def encode_rows(df: DataFrame, id_col: str, blocks: list[Block], weights: dict, out_col: str = "code") -> DataFrame:
    """The concatenated codes of every block for each row, keyed by ``id_col``."""
    spec = [(b.columns, b.net, np.asarray(weights[b.name])) for b in blocks]
    cols = [c for b in blocks for c in b.columns]
    schema = T.StructType(
        [T.StructField(id_col, T.LongType()), T.StructField(out_col, T.ArrayType(T.DoubleType()))]
    )

    def run(batches):
        for pdf in batches:
            codes = [encode(net, w, pdf[bcols].to_numpy(dtype=float)) for bcols, net, w in spec]
            full = np.concatenate(codes, axis=1) if codes else np.zeros((len(pdf), 0))
            yield pd.DataFrame({id_col: pdf[id_col].astype("int64"), out_col: list(full)})

    return df.select(id_col, *[F.col(c).cast("double").alias(c) for c in cols]).mapInPandas(run, schema)


def reconstruction_loss(df: DataFrame, blocks: list[Block], weights: dict, cell_weights: dict | None = None) -> DataFrame:
    """Weighted mean squared reconstruction error over all rows and columns.

    Each partition returns its weighted error sum and cell count; the mean
    is their ratio (not divided by the sum of the weights).
    """
    spec = [
        (b.columns, b.net, np.asarray(weights[b.name]),
         None if cell_weights is None or b.name not in cell_weights else np.asarray(cell_weights[b.name], dtype=float))
        for b in blocks
    ]
    cols = [c for b in blocks for c in b.columns]
    schema = T.StructType([T.StructField("sq", T.DoubleType()), T.StructField("cells", T.LongType()), T.StructField("rows", T.LongType())])

    def run(batches):
        for pdf in batches:
            sq, cells = 0.0, 0
            for bcols, net, w, cw in spec:
                x = pdf[bcols].to_numpy(dtype=float)
                y = forward(net, w, x)[0][-1]
                wt = np.ones(x.shape[1]) if cw is None else cw
                sq += float((wt * (x - y) ** 2).sum())
                cells += x.size
            yield pd.DataFrame({"sq": [sq], "cells": [cells], "rows": [len(pdf)]})

    parts = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).mapInPandas(run, schema)
    return parts.agg(F.sum("rows").cast("bigint").alias("n_rows"), (F.sum("sq") / F.sum("cells")).alias("loss"))
