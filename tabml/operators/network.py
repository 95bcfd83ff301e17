"""A small classifying network, trained over Spark by mini-batches.

Rows are dealt to a fixed number of batches by a hash of their key.  For each
batch every task works out the gradient on its own rows, Spark sums the gradients, and the
driver takes one step with the sum (Adam; Kingma and Ba, 2015).  Only weights and
sums travel.  Gradients are rounded to a fixed step before they are added, so the sums
don't depend on their order, and each run gives the same network.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.session import ensure_checkpoint_dir

ROWS_PER_TASK = 200_000


@dataclass
class Rows:
    """One task's rows in order of their batch; validation rows have batch -1."""

    number: int
    x: np.ndarray
    y: np.ndarray
    batch: np.ndarray

    def of(self, batch: int) -> tuple[np.ndarray, np.ndarray]:
        a, b = np.searchsorted(self.batch, [batch, batch + 1])
        return self.x[a:b], self.y[a:b]


@dataclass
class Network:
    """Fully connected layers with rectifiers between them and class probabilities at the end."""

    layers: list[tuple[np.ndarray, np.ndarray]]
    dropout: float = 0.0
    history: list[dict] = field(default_factory=list)

    @classmethod
    def new(cls, sizes: list[int], dropout: float, seed: int) -> Network:
        random = np.random.default_rng(seed)
        return cls([(random.normal(size=(a, b)) * math.sqrt(2 / a), np.zeros(b)) for a, b in zip(sizes, sizes[1:])], dropout)

    def forward(self, x: np.ndarray, random: np.random.Generator | None = None) -> list[np.ndarray]:
        """The input of each layer and, last, the probabilities; ``random`` drops hidden units as in training."""
        inputs = [x]
        for i, (weights, bias) in enumerate(self.layers):
            out = inputs[-1] @ weights + bias
            if i < len(self.layers) - 1:
                out = np.maximum(out, 0)
                if random is not None and self.dropout:
                    out = out * (random.random(out.shape) >= self.dropout) / (1 - self.dropout)
            inputs.append(out)
        scores = np.exp(inputs[-1] - inputs[-1].max(1, keepdims=True))
        return [*inputs[:-1], scores / scores.sum(1, keepdims=True)]

    def gradients(self, x: np.ndarray, y: np.ndarray, random: np.random.Generator | None = None) -> list[np.ndarray]:
        """Gradient of the summed log loss for weights and bias of each layer."""
        *inputs, p = self.forward(x, random)
        slope, out = p - (y[:, None] == np.arange(p.shape[1])), []
        for (weights, _), given in zip(reversed(self.layers), reversed(inputs)):
            out += [slope.sum(0), given.T @ slope]
            # A dropped or silent unit gave 0; the others were scaled up by the dropout.
            slope = slope @ weights.T * (given > 0) / (1 - self.dropout if random is not None else 1)
        return out[::-1]


def spread_rows(rows: DataFrame, batches: int) -> RDD:
    """Blocks of ``rows`` (key, x, y, v) in a fixed order."""
    tasks = max(1, -(-rows.count() // ROWS_PER_TASK))
    batch = F.when(F.col("v"), F.lit(-1)).otherwise(F.pmod(F.xxhash64("key", F.lit("batch")), F.lit(batches)).cast("int"))
    dealt = rows.select("key", "x", "y", batch.alias("batch")).repartition(tasks, "key").sortWithinPartitions("batch", "key")

    def pack(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            data = [part.column("x").flatten().to_numpy(), part.column("y").to_numpy(), part.column("batch").to_numpy()]
            yield pa.RecordBatch.from_arrays([pa.array([d.tobytes()], pa.binary()) for d in data], ["x", "y", "batch"])

    def unpack(number: int, found: Iterator) -> Iterator[Rows]:
        parts = list(found)
        if parts:
            x, y, own = (np.frombuffer(b"".join(p[i] for p in parts), t) for i, t in enumerate((np.float64, np.float64, np.int32)))
            yield Rows(number, x.reshape(len(y), -1), y, own)

    packed = dealt.mapInArrow(pack, "x binary, y binary, batch binary").checkpoint()
    return packed.rdd.mapPartitionsWithIndex(unpack).persist(StorageLevel.MEMORY_AND_DISK)


def added(a: list, b: list) -> list:
    return [x + y for x, y in zip(a, b)]


def fit(rows: DataFrame, features: str, label: str, key: str, validates: str, hidden: tuple[int, ...] = (64, 64), classes: int = 2,
        epochs: int = 10, batches: int = 16, dropout: float = 0.3, rate: float = 0.001, seed: int = 42) -> Network:
    """A trained network, whose ``history`` has loss and accuracy of both splits after each epoch.

    ``features`` is an array column without nulls, ``label`` counts the classes
    from 0, and ``validates`` is a boolean column.  Rows without a label are left out.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    data = rows.where(F.col(label).isNotNull()).select(
        F.xxhash64(key).alias("key"), F.col(features).alias("x"), F.col(label).cast("double").alias("y"), F.col(validates).alias("v"))
    blocks = spread_rows(data, batches)
    n, width = blocks.map(lambda b: (len(b.y), b.x.shape[1])).reduce(lambda a, b: (a[0] + b[0], a[1]))
    network = Network.new([width, *hidden, classes], dropout, seed)
    step = 2.0 ** (math.ceil(math.log2(n)) - 46)
    moments = [[np.zeros(1), np.zeros(1)] for _ in range(2 * len(network.layers))]
    taken = 0
    for epoch in range(1, epochs + 1):
        for batch in range(batches):
            now = Network(network.layers, dropout)

            def gradient(block: Rows) -> list:
                x, y = block.of(batch)
                random = np.random.default_rng([seed, epoch, batch, block.number])
                return [len(y), *(np.rint(g / step) * step for g in now.gradients(x, y, random))]

            count, *total = blocks.map(gradient).treeReduce(added)
            if not count:
                continue
            taken += 1
            for i, g in enumerate(total):
                moments[i] = [0.9 * moments[i][0] + 0.1 * g / count, 0.999 * moments[i][1] + 0.001 * (g / count) ** 2]
            change = [rate * m / (1 - 0.9**taken) / (np.sqrt(v / (1 - 0.999**taken)) + 1e-8) for m, v in moments]
            network.layers = [(w - dw, b - db) for (w, b), dw, db in zip(network.layers, change[::2], change[1::2])]
        network.history += evaluated(blocks, network, epoch)
    blocks.unpersist()
    return network


def evaluated(blocks: RDD, network: Network, epoch: int) -> list[dict]:
    """Loss and accuracy of the training and validation rows, without dropout."""
    now = Network(network.layers)

    def measure(block: Rows) -> list:
        p, valid = now.forward(block.x)[-1], block.batch < 0
        own = p[np.arange(len(p)), block.y.astype(int)]
        loss, right = -np.log(np.maximum(own, 1e-15)), p.argmax(1) == block.y
        return [np.array([part.sum(), loss[part].sum(), right[part].sum()]) for part in (~valid, valid)]

    found = zip(("train", "validation"), blocks.map(measure).treeReduce(added))
    return [{"epoch": epoch, "split": split, "loss": float(loss / n), "accuracy": float(right / n)} for split, (n, loss, right) in found if n]
