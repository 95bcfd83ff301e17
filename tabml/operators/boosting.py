"""Gradient-boosted trees, grown together over one pass per tree level.

Features are cut into bins once.  In each pass over a large table every task sums gradients per
tree, node, feature and bin.  The sums are added up on the cluster, the splits are picked
there too, and only they reach the Spark driver.  A pass takes every growing tree one
level further: one per class, and those of each trial of a search, whatever round it is in.
So no trial waits for a deeper one, and each can stop, or go on from where it is, on its own.

Missing values (null or NaN) take the side of a split that suits them best.
Gradients are rounded to a fixed step before they are added, which makes their
sums, and so the trees, independent of how rows are spread.
"""

from __future__ import annotations

import math
import uuid
from collections import OrderedDict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.session import ensure_checkpoint_dir

BINS = 64
MISSING = BINS
#: Rows that one task holds; a table of no more is boosted in one task per trial.
BLOCK_ROWS = 200_000
#: Bytes of margins that a process keeps at hand between passes.
RECENT_BYTES = 64 * 2**20
#: Rounds after which the outcome of their trees is stored with the rows.
FRESH_ROUNDS = 10
#: Stored outcomes after which the chain of steps behind them is cut.
CHAIN = 10

#: Parameter names as booster libraries spell them.
NAMES = {"max_depth": "depth", "eta": "rate", "num_round": "rounds", "subsample": "row_sampling",
         "colsample_bytree": "column_sampling", "min_child_weight": "min_child_weight", "gamma": "gamma",
         "lambda": "l2", "alpha": "l1", "early_stopping_rounds": "patience"}


@dataclass(frozen=True)
class Settings:
    """How trees grow: a split must gain ``gamma``, and each side must weigh ``min_child_weight``."""

    rounds: int = 100
    depth: int = 5
    rate: float = 0.2
    row_sampling: float = 1.0
    column_sampling: float = 1.0
    min_child_weight: float = 1.0
    gamma: float = 0.0
    l2: float = 1.0
    l1: float = 0.0
    patience: int | None = None
    seed: int = 42

    @classmethod
    def named(cls, params: dict) -> Settings:
        """Settings from booster-style names such as ``eta`` and ``max_depth``."""
        unknown = sorted(set(params) - set(NAMES))
        if unknown:
            raise ValueError(f"unknown boosted-tree parameters: {', '.join(unknown)}")
        return cls(**{NAMES[k]: v for k, v in params.items()})


@dataclass
class Tree:
    """A binary tree by node number: node i has the children 2 i + 1 (bin up to ``bin``) and 2 i + 2."""

    feature: np.ndarray  # -1: a leaf, or no node
    bin: np.ndarray
    missing_left: np.ndarray
    value: np.ndarray

    @classmethod
    def stump(cls, depth: int) -> Tree:
        n = 2 ** (depth + 1) - 1
        return cls(np.full(n, -1, np.int16), np.zeros(n, np.uint8), np.zeros(n, bool), np.zeros(n))

    def nodes(self, x: np.ndarray) -> np.ndarray:
        """The leaf that each row of bins falls into."""
        node = np.zeros(len(x), np.int64)
        if self.feature[0] < 0 or not len(x):
            return node
        cells, first = np.ascontiguousarray(x).ravel(), np.arange(len(x)) * x.shape[1]
        # Bins by node and value: whether it goes left.  Leaves lead to themselves.
        inner, each = np.flatnonzero(self.feature >= 0), np.arange(MISSING + 1)
        goes = np.where(each == MISSING, self.missing_left[inner, None], each <= self.bin[inner, None])
        after = np.repeat(np.arange(len(self.feature)), MISSING + 1).reshape(-1, MISSING + 1)
        after[inner] = 2 * inner[:, None] + 2 - goes
        feature, after = np.maximum(self.feature, 0).astype(np.int64), after.ravel()
        for _ in range(int(inner[-1] + 1).bit_length()):
            node = after.take(node * (MISSING + 1) + cells.take(first + feature.take(node)))
        return node


@dataclass
class Model:
    """Trees per round and output, over bins that end at ``edges`` (one array per feature)."""

    objective: str
    features: list[str]
    edges: list[np.ndarray]
    base: np.ndarray
    trees: list[list[Tree]] = field(default_factory=list)

    def bins(self, values: np.ndarray) -> np.ndarray:
        """The bin of each value: the number of edges below it."""
        cut = [np.where(np.isnan(v), MISSING, np.searchsorted(e, v)) for v, e in zip(values.T, self.edges)]
        return np.stack(cut, axis=1).astype(np.uint8) if cut else np.zeros(values.shape, np.uint8)

    def margins(self, x: np.ndarray) -> np.ndarray:
        """The summed trees of each output for rows of bins."""
        out = np.tile(self.base, (len(x), 1))
        for trees in self.trees:
            for k, tree in enumerate(trees):
                out[:, k] += tree.value[tree.nodes(x)]
        return out

    def predict(self, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """``keep`` and ``scores``: the predicted value, or each class's probability (binary: that of class 1)."""
        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                made = link(self.objective, self.margins(self.bins(matrix(batch.column("_x"), len(self.features)))))
                scores = pa.ListArray.from_arrays(np.arange(len(made) + 1) * made.shape[1], made.ravel())
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), scores.cast(pa.list_(pa.float64()))], [*keep, "scores"])

        source = rows.select(*keep, values(self.features).alias("_x"))
        ddl = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keep).schema), "scores array<double>"])
        return source.mapInArrow(score, ddl)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as two tables below ``path``: one row with its terms, and its nodes."""
        terms = [(self.objective, self.features, [e.tolist() for e in self.edges], self.base.tolist())]
        spark.createDataFrame(terms, "objective string, features array<string>, edges array<array<double>>, base array<double>") \
            .coalesce(1).write.parquet(f"{path}/terms")
        rows = [(r, k, len(t.value), int(i), int(t.feature[i]), int(t.bin[i]), bool(t.missing_left[i]), float(t.value[i]))
                for r, trees in enumerate(self.trees) for k, t in enumerate(trees)
                for i in np.flatnonzero((t.feature >= 0) | (t.value != 0) | (np.arange(len(t.value)) == 0))]
        spark.createDataFrame(rows, "round int, output int, size int, node int, feature int, bin int, missing_left boolean, value double") \
            .coalesce(1).write.parquet(f"{path}/nodes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        t = spark.read.parquet(f"{path}/terms").first()
        model = cls(t.objective, t.features, [np.array(e) for e in t.edges], np.array(t.base))
        nodes = spark.read.parquet(f"{path}/nodes").collect()
        model.trees = [[] for _ in range(max((r["round"] for r in nodes), default=-1) + 1)]
        for r in sorted(nodes, key=lambda r: (r["round"], r.output, r.node)):
            trees = model.trees[r["round"]]
            if len(trees) == r.output:
                trees.append(Tree.stump((r.size + 1).bit_length() - 2))
            tree = trees[r.output]
            tree.feature[r.node], tree.bin[r.node] = r.feature, r.bin
            tree.missing_left[r.node], tree.value[r.node] = r.missing_left, r.value
        return model


def values(features: Sequence[str]) -> Column:
    return F.array(*[F.col(f).cast("double") for f in features])


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of an array column as doubles, nulls as NaN."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def link(objective: str, margins: np.ndarray) -> np.ndarray:
    """Predictions from margins: values, the probability of class 1, or of each class."""
    if objective == "squared":
        return margins
    if objective == "logistic":
        return 1 / (1 + np.exp(-np.clip(margins, -500, 500)))
    shifted = np.exp(margins - margins.max(1, keepdims=True))
    return shifted / shifted.sum(1, keepdims=True)


def losses(objective: str, y: np.ndarray, margins: np.ndarray) -> float:
    """Summed squared error or log loss."""
    p = link(objective, margins)
    if objective == "squared":
        return float(((p[:, 0] - y) ** 2).sum())
    likely = np.where(y == 1, p[:, 0], 1 - p[:, 0]) if objective == "logistic" else p[np.arange(len(y)), y.astype(int)]
    return float(-np.log(np.maximum(likely, 1e-15)).sum())


@dataclass
class Block:
    """Some rows of a task: bins, labels, keys, whether they validate, and the stored margins of each trial."""

    name: str
    x: np.ndarray
    y: np.ndarray
    key: np.ndarray
    validates: np.ndarray
    margins: dict[int, np.ndarray]


@dataclass
class Trial:
    """A model in training, with the trees that the rows' stored margins don't hold yet."""

    number: int
    settings: Settings
    model: Model
    fresh: list[list[Tree]] = field(default_factory=list)
    history: list[float] = field(default_factory=list)  # validation loss after each round
    stopped: bool = False

    @property
    def rounds(self) -> int:
        return len(self.model.trees)

    @property
    def best_round(self) -> int:
        """The round, from 1, with the lowest validation loss (the first of equals)."""
        return 1 + min(range(len(self.history)), key=lambda r: (self.history[r], r)) if self.history else 0

    def columns(self, round_: int) -> np.ndarray:
        n = len(self.model.features)
        kept = max(1, round(n * self.settings.column_sampling))
        return np.sort(np.random.default_rng([self.settings.seed, round_]).choice(n, kept, replace=False))


def uniform(key: np.ndarray, salt: int) -> np.ndarray:
    """A number in [0, 1) from each row's key."""
    z = key + np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        z = (z ^ (z >> np.uint64(shift))) * np.uint64(factor)
    return (z >> np.uint64(11)).astype(np.float64) / 2**53


#: Margins that this process worked out last, by block and trial, with the rounds they hold; any may be missing.
_recent: OrderedDict[tuple[str, int], tuple[int, np.ndarray]] = OrderedDict()


def current(block: Block, trial: int, base: np.ndarray, fresh: list[list[Tree]], rounds: int) -> np.ndarray:
    """A trial's margins after ``rounds`` rounds, of which the rows' stored margins lack the ``fresh`` ones."""
    stored = rounds - len(fresh)
    done, out = _recent.pop((block.name, trial), (-1, None))
    if not stored <= done <= rounds:
        done, out = stored, block.margins[trial].copy() if trial in block.margins else np.tile(base, (len(block.y), 1))
    for trees in fresh[done - stored :]:
        for k, tree in enumerate(trees):
            out[:, k] += tree.value[tree.nodes(block.x)]
    _recent[block.name, trial] = rounds, out
    while len(_recent) > 1 and sum(m.nbytes for _, m in _recent.values()) > RECENT_BYTES:
        _recent.popitem(last=False)
    return out


@dataclass
class Ask:
    """What a pass finds for one trial: the splits of the open nodes of its growing trees."""

    trial: int
    settings: Settings
    rounds: int
    objective: str
    base: np.ndarray
    fresh: list[list[Tree]]
    growing: list[Tree]
    open: list[np.ndarray]
    columns: np.ndarray
    salt: int
    with_loss: bool


def sums(block: Block, ask: Ask, step: float) -> tuple[list[np.ndarray], float]:
    """Per growing tree the gradients and weights by open node, column and bin; and the validation loss."""
    margins = current(block, ask.trial, ask.base, ask.fresh, ask.rounds)
    valid, train = block.validates, ~block.validates
    loss = losses(ask.objective, block.y[valid], margins[valid]) if ask.with_loss and valid.any() else 0.0
    if not ask.growing:
        return [], loss
    if ask.settings.row_sampling < 1:
        train = train & (uniform(block.key, ask.salt) < ask.settings.row_sampling)
    rows = np.flatnonzero(train)
    x, y = block.x[rows], block.y[rows]
    p, out, width = link(ask.objective, margins[rows]), [], BINS + 1
    for k, (tree, nodes) in enumerate(zip(ask.growing, ask.open)):
        shape = (len(nodes), len(ask.columns), width)
        if not len(nodes):
            out.append(np.zeros((2, *shape)))
            continue
        slot = np.full(len(tree.feature), -1)
        slot[nodes] = np.arange(len(nodes))
        at = slot[tree.nodes(x)]
        here = np.flatnonzero(at >= 0)
        target = (y[here] == k) if ask.objective == "softmax" else y[here]
        slope, start = np.rint((p[here, k] - target) / step) * step, at[here] * width
        # Without weights, rows are counted.
        weight = None if ask.objective == "squared" else np.rint(np.maximum(p[here, k] * (1 - p[here, k]), 1e-9) / 2.0**-20) * 2.0**-20
        found = np.empty((2, *shape))
        for i, column in enumerate(ask.columns):
            cell = start + x[here, column]
            for j, v in enumerate((slope, weight)):
                found[j, :, i] = np.bincount(cell, v, len(nodes) * width).reshape(-1, width)
        out.append(found)
    return out, loss


def shrunk(g: np.ndarray, s: Settings) -> np.ndarray:
    return np.sign(g) * np.maximum(np.abs(g) - s.l1, 0)


@dataclass
class Splits:
    """The best split of each open node (feature -1: none gains enough), and the values of the node and its children."""

    feature: np.ndarray
    bin: np.ndarray
    missing_left: np.ndarray
    value: np.ndarray
    left: np.ndarray
    right: np.ndarray


def best_splits(found: np.ndarray, columns: np.ndarray, s: Settings) -> Splits:
    """Where each node gains most, by its gradients and weights per column and bin."""
    def worth(g: np.ndarray, h: np.ndarray) -> np.ndarray:
        return shrunk(g, s) ** 2 / np.maximum(h + s.l2, 1e-12)

    def value(g: np.ndarray, h: np.ndarray) -> np.ndarray:
        return -s.rate * shrunk(g, s) / np.maximum(h + s.l2, 1e-12)

    parts = []
    for first in range(0, max(found.shape[1], 1), 64):  # few nodes at a time, so that the steps between stay small
        g, h = found[:, first : first + 64]
        total_g, total_h = g[:, 0].sum(1), h[:, 0].sum(1)
        known_g, known_h = np.cumsum(g[..., :BINS], 2)[..., :-1], np.cumsum(h[..., :BINS], 2)[..., :-1]
        # Missing values on the right, then on the left.
        left_g, left_h = np.stack([known_g, known_g + g[..., BINS:]], 1), np.stack([known_h, known_h + h[..., BINS:]], 1)
        all_g, all_h = total_g[:, None, None, None], total_h[:, None, None, None]
        right_g, right_h = all_g - left_g, all_h - left_h
        gain = (worth(left_g, left_h) + worth(right_g, right_h) - worth(all_g, all_h)) / 2
        gain = np.where((left_h >= max(s.min_child_weight, 1e-9)) & (right_h >= max(s.min_child_weight, 1e-9)), gain, -np.inf)
        at = gain.reshape(len(gain), math.prod(gain.shape[1:])).argmax(1)
        side, column, bin_ = np.unravel_index(at, gain.shape[1:])
        best = np.arange(len(gain)), side, column, bin_
        feature = np.where(gain[best] > max(s.gamma, 1e-9), columns[column], -1)
        parts.append((feature, bin_, side == 1, value(total_g, total_h), value(left_g[best], left_h[best]), value(right_g[best], right_h[best])))
    return Splits(*map(np.concatenate, zip(*parts)))


def split(tree: Tree, nodes: np.ndarray, best: Splits, last: bool) -> np.ndarray:
    """Split the open nodes where it gains enough; the nodes that are open next."""
    if len(nodes) and nodes[0] == 0:
        tree.value[0] = best.value[0]
    gains = best.feature >= 0
    at = nodes[gains]
    tree.feature[at], tree.bin[at], tree.missing_left[at] = best.feature[gains], best.bin[gains], best.missing_left[gains]
    tree.value[2 * at + 1], tree.value[2 * at + 2] = best.left[gains], best.right[gains]
    return np.array([], np.int64) if last else np.stack([2 * at + 1, 2 * at + 2], 1).ravel()


class HeldRows:
    """All rows in this process."""

    def __init__(self, block: Block) -> None:
        self.block = Block(block.name, block.x, block.y, block.key, block.validates, {})

    def sums(self, asks: list[Ask], step: float) -> list:
        made = [sums(self.block, ask, step) for ask in asks]
        return [([best_splits(f, ask.columns, ask.settings) for f in per_tree], loss) for ask, (per_tree, loss) in zip(asks, made)]

    def store(self, trials: Sequence[Trial]) -> None:
        self.block = settled(self.block, trials)


class SpreadRows:
    """Rows in blocks over the cluster."""

    def __init__(self, blocks: RDD) -> None:
        self.blocks, self.age = blocks, 0

    def sums(self, asks: list[Ask], step: float) -> list:
        def parts(block: Block) -> Iterator[tuple[tuple[int, int], np.ndarray | float]]:
            for i, ask in enumerate(asks):
                per_tree, loss = sums(block, ask, step)
                yield (i, -1), loss
                yield from (((i, k), found) for k, found in enumerate(per_tree))

        def picked(part: tuple[tuple[int, int], np.ndarray | float]) -> tuple[tuple[int, int], Splits | float]:
            (i, k), found = part
            return (i, k), found if k < 0 else best_splits(found, asks[i].columns, asks[i].settings)

        # Added up on the cluster tree by tree, so the Spark driver gets only splits, however many blocks and bins there are.
        keys = sum(1 + len(ask.growing) for ask in asks)
        found = dict(self.blocks.flatMap(parts).reduceByKey(add, min(keys, self.blocks.getNumPartitions())).map(picked).collect())
        return [([found[i, k] for k in range(len(ask.growing))], found[i, -1]) for i, ask in enumerate(asks)]

    def store(self, trials: Sequence[Trial]) -> None:
        old, self.age = self.blocks, self.age + 1
        self.blocks = old.map(lambda block: settled(block, trials)).persist(StorageLevel.MEMORY_AND_DISK)
        if self.age % CHAIN == 0:
            self.blocks.checkpoint()
        self.blocks.count()
        old.unpersist()


def settled(block: Block, trials: Sequence[Trial]) -> Block:
    made = {t.number: current(block, t.number, t.model.base, t.fresh, t.rounds).copy() for t in trials}
    return Block(block.name, block.x, block.y, block.key, block.validates, {**block.margins, **made})


class Round:
    """The trees that a trial is growing, and their open nodes."""

    def __init__(self, trial: Trial) -> None:
        self.trial, self.level, self.grown = trial, 0, False
        self.growing = [Tree.stump(trial.settings.depth) for _ in trial.model.base]
        self.opened = [np.array([0]) for _ in trial.model.base]

    def split(self, best: list[Splits]) -> None:
        """Take the trees a level further."""
        self.level += 1
        last = self.level == self.trial.settings.depth
        self.opened = [split(*each, last) for each in zip(self.growing, self.opened, best)]
        self.grown = not any(map(len, self.opened))


@dataclass
class Growth:
    """Grows the trees of trials, wherever the rows are."""

    rows: HeldRows | SpreadRows
    step: float
    validation_rows: int

    def grow(self, trials: Sequence[Trial], rounds: int | None, at_once: int | None = None) -> None:
        ends = {t.number: t.settings.rounds if rounds is None else len(t.model.trees) + rounds for t in trials}
        for trial in trials:
            trial.stopped = False
        waiting, going = [t for t in trials if len(t.model.trees) < ends[t.number]], []
        while waiting or going:
            room = len(waiting) if at_once is None else at_once - len(going)
            going, waiting = going + [Round(t) for t in waiting[:room]], waiting[room:]
            going = [after for r in self.next_level(going) if (after := self.following(r, ends))]
            if any(len(t.fresh) >= FRESH_ROUNDS for t in trials):
                self.rows.store([t for t in trials if t.fresh])
                for t in trials:
                    t.fresh = []
        unscored = [t for t in trials if len(t.history) < len(t.model.trees)]
        if unscored and self.validation_rows:
            for t, (_, loss) in zip(unscored, self.rows.sums([ask(t, [], [], True) for t in unscored], self.step)):
                self.judge(t, loss)

    def next_level(self, going: list[Round]) -> list[Round]:
        """One pass: each round a level further.  Rounds of trials that stop are left out."""
        judged = [r.level == 0 and self.validation_rows > 0 for r in going]
        asks = [ask(r.trial, r.growing, r.opened, j and len(r.trial.history) < len(r.trial.model.trees)) for r, j in zip(going, judged)]
        kept = []
        for r, j, (best, loss) in zip(going, judged, self.rows.sums(asks, self.step)):
            if not (j and self.judge(r.trial, loss)):
                r.split(best)
                kept.append(r)
        return kept

    def following(self, r: Round, ends: dict[int, int]) -> Round | None:
        """The round itself until its trees are grown, then the trial's next one, if any."""
        if not r.grown:
            return r
        r.trial.model.trees.append(r.growing)
        r.trial.fresh.append(r.growing)
        return Round(r.trial) if len(r.trial.model.trees) < ends[r.trial.number] else None

    def judge(self, trial: Trial, loss: float) -> bool:
        """Note the validation loss of the trees so far; True if patience has ended."""
        if len(trial.history) < len(trial.model.trees):
            trial.history.append(loss / self.validation_rows)
        patience = trial.settings.patience
        trial.stopped = patience is not None and len(trial.history) - trial.best_round >= patience
        return trial.stopped


def ask(trial: Trial, growing: list[Tree], opened: list[np.ndarray], with_loss: bool) -> Ask:
    s, at, model = trial.settings, trial.rounds, trial.model
    return Ask(trial.number, s, at, model.objective, model.base, trial.fresh, growing, opened, trial.columns(at),
               s.seed * 1_000_003 + at, with_loss)


class Booster:
    """Trials over one table of rows; :meth:`grow` takes them further.

    A table of one block is sent to the tasks, and each task grows one trial to the
    end.  A larger one stays spread, and all trials grow in the same passes.
    The trees are the same either way.
    """

    def __init__(self, rows: DataFrame, features: Sequence[str], label: str, key: str, validates: str | None = None,
                 objective: str = "squared", classes: int = 2, block_rows: int = BLOCK_ROWS) -> None:
        """``rows`` with a numeric label (classes count from 0) and a key; ``validates`` names a boolean column.

        Row sampling goes by the key, so rows of one key are sampled together.
        Rows without a label are left out.  Without labelled training rows it raises a ValueError.
        """
        ensure_checkpoint_dir(rows.sparkSession)
        check = F.coalesce(F.col(validates), F.lit(False)) if validates else F.lit(False)
        data = rows.where(F.col(label).isNotNull()).select(
            F.xxhash64(key).alias("key"), values(features).alias("x"), F.col(label).cast("double").alias("y"), check.alias("v")).checkpoint()
        train = data.where("not v")
        steps = [i / BINS for i in range(1, BINS)]
        edges = [F.percentile_approx(F.nanvl(F.col("x")[i], F.lit(None)), steps, 10_000) for i in range(len(features))]
        found = train.agg(F.count("*").alias("n"), F.avg("y").alias("mean"), F.min("y").alias("low"), F.max("y").alias("high"), F.array(*edges).alias("edges")).first()
        if not found.n:
            raise ValueError("no labelled rows to train on")
        if objective == "squared":
            base = np.array([found.mean])
        elif objective == "logistic":
            p = min(max(found.mean, 1e-6), 1 - 1e-6)
            base = np.array([math.log(p / (1 - p))])
        else:
            seen = dict(train.groupBy(F.col("y").cast("int")).count().collect())
            base = np.log(np.array([max(seen.get(k, 0), 1e-9) for k in range(classes)]) / found.n)
        self.start = Model(objective, list(features), [np.unique(np.array(e or [], np.float64)) for e in found.edges], base)
        self.spark, self.train_rows, self.trials = rows.sparkSession, found.n, []
        self.validation_rows = data.where("v").count() if validates else 0
        # Sums over all rows stay below 2**53 steps, so they are exact in any order.
        widest = max(found.high - found.low, 1e-300) if objective == "squared" else 1.0
        self.step = 2.0 ** math.ceil(math.log2(widest * 8 * found.n) - 52)
        blocks = (self.train_rows + self.validation_rows) / block_rows
        # Beyond one block, smaller ones keep the whole cluster at work.
        tasks = 1 if blocks <= 1 else max(math.ceil(blocks), min(math.ceil(blocks * 4), self.spark.sparkContext.defaultParallelism))
        blocks = self._blocks(data, tasks)
        self.held = self.spark.sparkContext.broadcast(blocks.first()) if tasks == 1 else None
        self.growth = None if self.held else Growth(SpreadRows(blocks.persist(StorageLevel.MEMORY_AND_DISK)), self.step, self.validation_rows)

    def _blocks(self, data: DataFrame, tasks: int) -> RDD:
        start, width, name = self.start, len(self.start.features), uuid.uuid4().hex

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                parts = [start.bins(matrix(batch.column("x"), width)), *(batch.column(c).to_numpy(zero_copy_only=False) for c in ("y", "key", "v"))]
                yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts], ["x", "y", "key", "v"])

        def unpack(task: int, rows: Iterator) -> Iterator[Block]:
            parts = list(rows)
            if parts:
                x, y, key, v = (np.frombuffer(b"".join(p[i] for p in parts), t) for i, t in enumerate((np.uint8, np.float64, np.uint64, bool)))
                yield Block(f"{name}-{task}", x.reshape(-1, width), y, key, v, {})

        packed = data.repartition(tasks, "key").sortWithinPartitions("key").mapInArrow(pack, "x binary, y binary, key binary, v binary")
        return packed.checkpoint().rdd.mapPartitionsWithIndex(unpack)

    def add(self, settings: Settings) -> Trial:
        start = self.start
        trial = Trial(len(self.trials), settings, Model(start.objective, start.features, start.edges, start.base))
        self.trials.append(trial)
        return trial

    def grow(self, trials: Sequence[Trial], rounds: int | None = None, at_once: int | None = None) -> None:
        """``rounds`` further rounds for each trial (default: up to its settings' rounds), or fewer if its patience ends.

        ``at_once`` limits how many trials grow at a time.
        """
        if not self.held:
            self.growth.grow(trials, rounds, at_once)
            return
        held, step, n = self.held, self.step, self.validation_rows

        def alone(trial: Trial) -> Trial:
            trial.fresh = list(trial.model.trees)
            Growth(HeldRows(held.value), step, n).grow([trial], rounds)
            return trial

        size = at_once or max(len(trials), 1)
        for group in (trials[i : i + size] for i in range(0, len(trials), size)):
            for trial, grown in zip(group, self.spark.sparkContext.parallelize(group, len(group)).map(alone).collect()):
                trial.__dict__.update(grown.__dict__)

    def close(self) -> None:
        if self.growth:
            self.growth.rows.blocks.unpersist()


def fit(rows: DataFrame, features: Sequence[str], label: str, key: str, settings: Settings = Settings(),
        validates: str | None = None, objective: str = "squared", classes: int = 2) -> Trial:
    """One model; with patience it keeps the rounds up to the best one."""
    booster = Booster(rows, features, label, key, validates, objective, classes)
    trial = booster.add(settings)
    booster.grow([trial])
    booster.close()
    if settings.patience is not None and trial.history:
        trial.model.trees = trial.model.trees[: trial.best_round]
    return trial
