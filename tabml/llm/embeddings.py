"""Near-duplicate embeddings by an inverted multi-index.

Vectors are scaled to length 1 and cut in two halves, each with a codebook of
its own; the pairs of code words form a grid of cells.  Every vector lives in
the cell of its halves and visits further cells in the order of how near their
borders are, until neighbours are found with the target recall.  Where two
meet, their exact cosine decides.  The vectors of a crowded cell live in several
blocks, and its visitors go to each of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm.components import connected_components
from tabml.session import ensure_checkpoint_dir
from tabml.sources.tables import read_table

#: Vectors that the codebooks are fitted on, at most about; all vectors are indexed and compared.
SAMPLE_ROWS = 20_000
CODE_WORDS = 64
#: Share of neighbours just at the least cosine whose cell a search must reach.
TARGET_RECALL = 0.9999
#: Vectors, and their bytes, that a task holds at once, at most about.
BLOCK_ROWS = 8192
BLOCK_BYTES = 32 << 20


@dataclass(frozen=True)
class Grid:
    """Two codebooks, and how far (squared) beyond its own cell's border a search goes."""

    books: tuple[np.ndarray, np.ndarray]
    reach: float

    def margins(self, unit: np.ndarray) -> list[np.ndarray]:
        """For each half, the squared distance of each vector to the region of each code word, at least."""
        out = []
        for half, book in zip(np.split(unit, [self.books[0].shape[1]], axis=1), self.books):
            far = (half**2).sum(1)[:, None] - 2 * half @ book.T + (book**2).sum(1)
            own = far.argmin(1)
            apart = np.sqrt(((book[:, None] - book) ** 2).sum(2)) + 1e-12
            beyond = (far - far[np.arange(len(far)), own][:, None]) / (2 * apart[own])
            beyond[np.arange(len(far)), own] = 0
            out.append(np.maximum(beyond, 0) ** 2)
        return out

    def homes(self, margins: list[np.ndarray]) -> np.ndarray:
        """The cell that each vector lives in."""
        return margins[0].argmin(1) * margins[1].shape[1] + margins[1].argmin(1)

    def visits(self, margins: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Vector and cell of each visit: both halves' code words from the nearest on, while their margins' sum is in reach."""
        k = margins[1].shape[1]
        order = [np.argsort(m, axis=1, kind="stable") for m in margins]
        near = [np.take_along_axis(m, o, axis=1) for m, o in zip(margins, order)]
        row, cell = [], []
        for i in range(near[0].shape[1]):
            open_ = np.flatnonzero(near[0][:, i] <= self.reach)
            if not len(open_):
                break
            r, j = np.nonzero(near[0][open_, i][:, None] + near[1][open_] <= self.reach)
            row.append(open_[r])
            cell.append(order[0][open_[r], i] * k + order[1][open_[r], j])
        return np.concatenate(row), np.concatenate(cell)


def fit(sample: np.ndarray, least: float, words: int = CODE_WORDS, recall: float = TARGET_RECALL) -> Grid:
    """Codebooks by k-means, and the reach that finds ``recall`` of neighbours at cosine ``least``."""
    random, books = np.random.default_rng(7), []
    for half in np.split(sample, [sample.shape[1] // 2], axis=1):
        book = half[random.choice(len(half), min(words, len(half)), replace=False)]
        for _ in range(10):
            own = ((book**2).sum(1) - 2 * half @ book.T).argmin(1)
            n = np.bincount(own, minlength=len(book))
            sums = np.stack([np.bincount(own, half[:, d], len(book)) for d in range(half.shape[1])], axis=1)
            book = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], book)
        books.append(book)
    grid = Grid((books[0], books[1]), 0.0)
    # Neighbours exactly at the least cosine, in random directions.
    some = sample[random.integers(0, len(sample), 50_000)]
    aside = random.normal(size=some.shape)
    aside -= (aside * some).sum(1)[:, None] * some
    aside /= np.linalg.norm(aside, axis=1)[:, None] + 1e-12
    other = grid.margins(least * some + math.sqrt(1 - least**2) * aside)
    own = [m.argmin(1) for m in other]
    sums = sum(m[np.arange(len(some)), o] for m, o in zip(grid.margins(some), own))
    return Grid(grid.books, float(np.quantile(sums, recall)))


def matrix(column: pa.Array) -> np.ndarray:
    return np.stack([np.frombuffer(v.as_buffer(), np.float64) for v in column])


def cell_rows(rows: DataFrame, shared: Broadcast[Grid], block_rows: int) -> DataFrame:
    """A row for each of ``rows`` at home, and one for each block of vectors that it visits.

    Blocks are numbered within cell and label and hold about ``block_rows`` vectors at most.
    """

    def live(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 512):
                part = batch.slice(a, 512)
                home = shared.value.homes(shared.value.margins(matrix(part.column("unit"))))
                yield pa.RecordBatch.from_arrays([pa.array(home, pa.int32()), part.column("label")], ["cell", "label"])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grid = shared.value
        for batch in batches:
            for a in range(0, batch.num_rows, 512):
                part = batch.slice(a, 512)
                margins = grid.margins(matrix(part.column("unit")))
                home = grid.homes(margins)
                row, cell = grid.visits(margins)
                take = pa.array(np.concatenate([np.arange(len(home)), row]))
                at = pa.array(np.concatenate([home, cell]), pa.int32())
                visits = pa.array(np.arange(len(take)) >= len(home))
                own = pa.array(home, pa.int32()).take(take)
                data = [part.column(c).take(take) for c in ("node", "label", "copies", "unit")]
                yield pa.RecordBatch.from_arrays([at, visits, own, *data], ["cell", "visits", "home", "node", "label", "copies", "unit"])

    crowded = rows.select("label", "unit").mapInArrow(live, "cell int, label long").groupBy("cell", "label").count()
    crowded = crowded.where(F.col("count") > block_rows)
    crowded = crowded.select("cell", "label", F.ceil(F.col("count") / block_rows).alias("blocks"))
    schema = "cell int, visits boolean, home int, node long, label long, copies long, unit binary"
    found = rows.mapInArrow(spread, schema).join(F.broadcast(crowded), ["cell", "label"], "left")
    found = found.withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    block = F.expr("if(visits, sequence(0L, blocks - 1), array(pmod(node, blocks)))")
    return found.withColumn("block", F.explode(block)).drop("blocks")


def links_in_cells(rows: DataFrame, grid: Grid, least: float, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rows (a, b, n) for ``rows`` (node, label, copies, unit: bytes of doubles).

    With b null, n further vectors link to node a; otherwise a and b are linked.
    Instead of all pairs of a dense cell, enough links are given to keep its
    components, and their number is counted.
    """
    shared = rows.sparkSession.sparkContext.broadcast(grid)
    block_rows = max(1, min(block_rows, BLOCK_BYTES // (8 * sum(book.shape[1] for book in grid.books))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grid, k = shared.value, len(shared.value.books[1])
        now, held = None, []
        homes = None
        for batch in batches:
            cell, label, block, visits = (batch.column(c).to_numpy(zero_copy_only=False) for c in order)
            cuts = np.flatnonzero(np.any([np.diff(x.astype(np.int64)) != 0 for x in (cell, label, block, visits)], axis=0)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                if (cell[a], label[a], block[a]) != now:
                    now, held, homes = (cell[a], label[a], block[a]), [], None
                if not visits[a]:
                    held.append(batch.slice(a, b - a))
                elif held:
                    if homes is None:
                        homes = Cell(pa.Table.from_batches(held).combine_chunks().to_batches()[0], grid, least)
                    size = min(1024, max(1, (1 << 20) // len(homes.node)))
                    for x in range(a, b, size):
                        yield from homes.meet(batch.slice(x, min(size, b - x)), k)

    order = ["cell", "label", "block", "visits"]
    spread_out = cell_rows(rows, shared, block_rows).repartition(*order[:3]).sortWithinPartitions(*order)
    return spread_out.mapInArrow(compare, "a long, b long, n long")


class Cell:
    """The vectors that live in one block of a cell, of one label."""

    def __init__(self, rows: pa.RecordBatch, grid: Grid, least: float) -> None:
        self.node, self.copies = (rows.column(c).to_numpy() for c in ("node", "copies"))
        self.unit, self.least, self.reach = matrix(rows.column("unit")), least, grid.reach
        self.margins = grid.margins(self.unit)
        self.label = np.arange(len(self.node))

    def meet(self, rows: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
        """Link visitors to the vectors here."""
        node, copies, home = (rows.column(c).to_numpy() for c in ("node", "copies", "home"))
        near = (matrix(rows.column("unit")) @ self.unit.T >= self.least) & (node[:, None] != self.node)
        some = np.flatnonzero(near.any(1))
        if not len(some):
            return
        near, node, copies, home = near[some], node[some], copies[some], home[some]
        # A visitor counts its links here.  A resident counts those to visitors whose own cell it doesn't visit.
        one_sided = near & ((self.margins[0][:, home // k] + self.margins[1][:, home % k]).T > self.reach)
        counted = [(node, near @ self.copies), (self.node, copies @ one_sided)]
        links = [(node, self.node[near.argmax(1)])]
        near = near[near.sum(1) > 1]
        while len(near):
            low = np.where(near, self.label, len(self.label)).min(1)
            label = np.minimum(self.label, np.where(near, low[:, None], len(self.label)).min(0))
            changed = label != self.label
            if not changed.any():
                break
            old, new = np.unique(np.stack([self.label[changed], label[changed]]), axis=1)
            links.append((self.node[old], self.node[new]))
            self.label = label
        a, n = (np.concatenate(x) for x in zip(*counted))
        a, n = a[n > 0], n[n > 0]
        left, right = (np.concatenate(x) for x in zip(*links))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([a, left])),
                pa.concat_arrays([pa.nulls(len(a), pa.int64()), pa.array(right)]),
                pa.array(np.concatenate([n, np.zeros(len(left), np.int64)]).astype(np.int64)),
            ],
            ["a", "b", "n"],
        )


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """vec_id, n_links, component_id and kept for each row of ``vectors`` (vec_id, embedding, label).

    Two vectors link if they have the same label and length and their cosine, in
    double precision, is at least ``least``.  n_links counts the other rows linked
    directly, component_id is the smallest vec_id that links reach, and kept
    marks the row of that id.  Vectors that are null, zero or empty, hold null
    or non-finite values, or have no label link with nothing.  Equal vectors of one label are compared once.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    number = "array<double>"
    sound = F.coalesce(
        F.col("label").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
        & F.exists("embedding", lambda x: x != 0),
        F.lit(False),
    )
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast(number).alias("embedding"), sound.alias("sound"))
    rows = rows.withColumn("node", F.when(F.col("sound"), F.xxhash64("label", "embedding")))
    groups = rows.where("node is not null").groupBy("node").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding")
    )

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("embedding")).to_numpy()
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                data = part.column("embedding").flatten().to_numpy().reshape(part.num_rows, -1)
                data = data / np.abs(data).max(1)[:, None]  # so that squares neither vanish nor overflow
                unit = data / np.linalg.norm(data, axis=1)[:, None]
                if size == 1:
                    unit = np.pad(unit, ((0, 0), (0, 1)))  # the index needs two halves
                yield pa.RecordBatch.from_arrays(
                    [
                        *(part.column(c) for c in ("node", "first", "copies", "label")),
                        pa.array(np.full(part.num_rows, size, np.int32)),
                        pa.array([u.tobytes() for u in unit], pa.binary()),
                    ],
                    ["node", "first", "copies", "label", "size", "unit"],
                )

    kind = vectors.schema["vec_id"].dataType.simpleString()
    groups = groups.mapInArrow(scale, f"node long, first {kind}, copies long, label long, size int, unit binary").checkpoint()
    found = spark.createDataFrame([], "a long, b long, n long")
    for size, n in groups.groupBy("size").count().where("count > 1").orderBy("size").collect():
        alike = groups.where(F.col("size") == size).drop("first", "size")
        chosen = alike.where(F.pmod("node", F.lit(1_000_000)) < 1_000_000 * min(1.0, SAMPLE_ROWS / n)) if n > SAMPLE_ROWS else alike
        sample = np.stack([np.frombuffer(r.unit, np.float64) for r in chosen.select("unit").toLocalIterator()])
        found = found.union(links_in_cells(alike, fit(sample, least), least).checkpoint())
    counts = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    component = connected_components(found.where("b is not null").select("a", "b"))
    known = groups.select("node", "first", "copies").join(counts, "node", "left").join(component, "node", "left")
    known = known.withColumn("component", F.coalesce("component", "node")).checkpoint()
    lowest = known.groupBy("component").agg(F.min("first").alias("lowest"))
    known = known.join(lowest, "component").select(
        "node", "lowest", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    ).checkpoint()
    out = rows.select("vec_id", "node").join(known, "node", "left")
    component_id = F.coalesce("lowest", "vec_id")
    return out.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of at least 0.98."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), least=0.98)
