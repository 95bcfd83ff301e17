"""Exact k-nearest-neighbour join by a tree of regions, without a cross join.

A sample of the points is halved again and again along its widest dimension
until each region holds a few dozen of them.  All points are sent to their region.
A query first finds the nearest points of its own region; they bound how far its
neighbours can be, so it then visits the regions within that distance and no
others.  Only the nearest points of a region leave it.  Regions follow the
points: where they crowd, regions are small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabml.session import ensure_checkpoint_dir

#: Share of the points that is sampled, and the least and largest sample.  The
#: largest one bounds what the Spark driver and each task hold.
SAMPLE_SHARE, LEAST_SAMPLE, LARGEST_SAMPLE = 0.02, 2_000, 200_000
REGION_SAMPLE = 32
#: Distances that a task holds at a time.
CELLS = 1 << 20


@dataclass
class Regions:
    """A binary tree; a negative child -r - 1 stands for region r, whose sampled points are ``near[r]``."""

    axis: list[int] = field(default_factory=list)
    cut: list[float] = field(default_factory=list)
    child: list[list[int]] = field(default_factory=list)
    near: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def of(cls, sample: np.ndarray, least: int) -> Regions:
        """Regions with ``least`` sampled points or more each, where there are as many."""
        tree = cls()
        todo = [(sample, None, 0)]  # points, parent node and side
        while todo:
            points, parent, side = todo.pop()
            spread = np.ptp(points, axis=0) if len(points) else np.zeros(1)
            axis = int(spread.argmax())
            here = len(tree.axis)
            if spread[axis] > 0:
                values = points[:, axis]
                cut = np.median(values)
                cut = cut if cut < values.max() else values[values < cut].max()
                left = values <= cut
            if len(points) < 2 * least or spread[axis] <= 0 or min(left.sum(), (~left).sum()) < least:
                here = -len(tree.near) - 1
                tree.near.append(points)
            else:
                tree.axis.append(axis)
                tree.cut.append(float(cut))
                tree.child.append([0, 0])
                todo += [(points[left], here, 0), (points[~left], here, 1)]
            if parent is not None:
                tree.child[parent][side] = here
        return tree

    def within(self, points: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Point and region for each region that may hold something within ``reach`` of the point."""
        if not self.axis:
            return np.arange(len(points)), np.zeros(len(points), np.int64)
        axis, cut, child = np.array(self.axis), np.array(self.cut), np.array(self.child)
        row, node, found = np.arange(len(points)), np.zeros(len(points), np.int64), []
        while len(row):
            beyond = points[row, axis[node]] - cut[node]
            sides = [(beyond <= reach[row], 0), (beyond > -reach[row], 1)]
            row, node = (np.concatenate(x) for x in zip(*((row[s], child[node[s], k]) for s, k in sides)))
            found.append((row[node < 0], -node[node < 0] - 1))
            row, node = row[node >= 0], node[node >= 0]
        return tuple(np.concatenate(x) for x in zip(*found))

    def reach(self, points: np.ndarray, k: int) -> np.ndarray:
        """A distance within which each point has ``k`` others; infinite if the sample can't tell."""
        row, region = self.within(points, np.zeros(len(points)))
        order, out = np.argsort(region, kind="stable"), np.full(len(points), np.inf)
        row, region = row[order], region[order]
        for a, b in zip(*(np.searchsorted(region, np.unique(region), side) for side in ("left", "right"))):
            sample = self.near[region[a]]
            for i in range(a, b if len(sample) >= k else a, 1024):
                part = row[i : min(i + 1024, b)]
                far = np.sqrt(((points[part][:, None] - sample) ** 2).sum(2))
                # A little more, against rounding.
                out[part] = np.partition(far, k - 1, axis=1)[:, k - 1] * (1 + 1e-9)
        return out


def coordinates(batch: pa.RecordBatch, dims: Sequence[str]) -> np.ndarray:
    return np.stack([batch.column(d).to_numpy(zero_copy_only=False) for d in dims], axis=1)


def in_regions(df: DataFrame, dims: Sequence[str], place: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """A row of ``df`` for each region that ``place`` gives its point and its ``_reach``, with the region as ``_region``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, region = place(coordinates(batch, dims), batch.column("_reach").to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([*(c.take(pa.array(row)) for c in batch.columns), pa.array(region, pa.int32())],
                                             [*batch.schema.names, "_region"])

    return df.mapInArrow(run, T.StructType([*df.schema, T.StructField("_region", T.IntegerType())]))


def nearest(points: np.ndarray, asked: np.ndarray, reach: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For some queries at a time: how many points each has, which, and how far; nearest first, ties to the earlier point."""
    step = max(1, CELLS // max(1, len(points)))
    for i in range(0, len(asked), step):
        far = np.sqrt(sum((asked[i : i + step, None, d] - points[:, d]) ** 2 for d in range(points.shape[1])))
        most = reach[i : i + step, None]
        if len(points) > k:
            most = np.minimum(most, np.partition(far, k - 1, axis=1)[:, k - 1 : k])
        row, point = np.nonzero(far <= most)
        order = np.lexsort((far[row, point], row))
        row, point = row[order], point[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < k
        row, point = row[first], point[first]
        yield np.bincount(row, minlength=len(far)), point, far[row, point]


def answers(asked: DataFrame, known: DataFrame, dims: Sequence[str], k: int) -> DataFrame:
    """Each row of ``asked`` with the k nearest points of its region, within its reach, as ``_near``.

    A task reads a region's points and then its queries, so only k points per
    query leave it, and it holds no more than one region's points.
    """
    id_type = known.schema["_pid"].dataType
    queries = asked.select(*dims, "_reach", "_region", F.lit(None).cast(id_type).alias("_pid"), F.lit(True).alias("_asks"))
    rows = known.select(*dims, "_reach", "_region", "_pid", F.lit(False).alias("_asks")).unionByName(queries)
    near = T.ArrayType(T.StructType([T.StructField("distance", T.DoubleType()), T.StructField("_pid", id_type)]))
    schema = T.StructType([*(asked.schema[d] for d in dims), T.StructField("_near", near)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, points, ids = None, [], []
        for batch in batches:
            region, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("_region", "_asks"))
            cuts = np.flatnonzero((np.diff(region) != 0) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(region)] if len(region) else []):
                part = batch.slice(a, b - a)
                if region[a] != here:
                    here, points, ids = region[a], [], []
                if not asks[a]:
                    points.append(coordinates(part, dims))
                    ids.append(part.column("_pid"))
                    continue
                if not points:
                    continue
                points, ids, at = [np.concatenate(points)], [pa.concat_arrays(ids)], 0
                for n, point, far in nearest(points[0], coordinates(part, dims), part.column("_reach").to_numpy(), k):
                    pairs = pa.StructArray.from_arrays([pa.array(far), ids[0].take(pa.array(point))], ["distance", "_pid"])
                    found = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n)]), pa.int32()), pairs)
                    yield pa.RecordBatch.from_arrays([*(part.column(d).slice(at, len(n)) for d in dims), found], [*dims, "_near"])
                    at += len(n)

    return rows.repartition("_region").sortWithinPartitions("_region", "_asks", "_pid").mapInArrow(run, schema)


def knn(queries: DataFrame, points: DataFrame, query_id: str, point_id: str, dims: Sequence[str], k: int,
        exclude_self: bool = False) -> DataFrame:
    """The k nearest points of each query: ``query_id, point_id, distance, rank``.

    Ties in distance go to the smaller point id.  Rows with a NULL, NaN or
    infinite coordinate take no part.  With ``exclude_self`` a point never neighbours the query
    with the same id.  Queries get fewer rows where there are fewer points.
    """
    ensure_checkpoint_dir(queries.sparkSession)
    dims, wanted = list(dims), k + exclude_self
    spot = [f"_{i}" for i in range(len(dims))]

    def sound(df: DataFrame, id_col: str, name: str) -> DataFrame:
        rows = df.select(F.col(id_col).alias(name), *[F.col(d).cast("double").alias(s) for d, s in zip(dims, spot)])
        return rows.dropna().where(" and ".join(f"abs({s}) < double('infinity')" for s in spot))

    asked, known = sound(queries, query_id, "_qid"), sound(points, point_id, "_pid")
    # Of points in one spot only those of the smallest ids can be among the nearest.
    place = F.row_number().over(Window.partitionBy(*spot).orderBy("_pid"))
    known = known.withColumn("_place", place).where(F.col("_place") <= wanted).drop("_place").checkpoint()
    n = known.count()
    share = min(1.0, max(SAMPLE_SHARE, LEAST_SAMPLE / max(n, 1)), LARGEST_SAMPLE / max(n, 1))
    chosen = known.where(F.pmod(F.xxhash64("_pid"), F.lit(1_000_000)) < round(1_000_000 * share)).select(*spot)
    tree = Regions.of(chosen.toPandas().to_numpy(np.float64).reshape(-1, len(dims)), max(REGION_SAMPLE, wanted))
    shared = queries.sparkSession.sparkContext.broadcast(tree)

    def home(x: np.ndarray, _: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return shared.value.within(x, np.zeros(len(x)))

    def others(x: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        (row, region), own = shared.value.within(x, reach), np.empty(len(x), np.int64)
        at, own_region = home(x, reach)
        own[at] = own_region
        return row[region != own[row]], region[region != own[row]]

    unbounded = F.lit(float("inf"))
    known = in_regions(known.withColumn("_reach", unbounded), spot, home)
    # Queries in one spot have the same neighbours.  Those in its own region bound how far the others can be.
    first = answers(in_regions(asked.select(*spot).distinct().withColumn("_reach", unbounded), spot, home), known, spot, wanted).checkpoint()
    # A little more, against rounding.
    reach = F.when(F.size("_near") >= wanted, F.element_at("_near", -1)["distance"] * (1 + 1e-9)).otherwise(unbounded)
    more = answers(in_regions(first.select(*spot, reach.alias("_reach")), spot, others), known, spot, wanted)
    near = F.slice(F.array_sort(F.flatten(F.collect_list("_near"))), 1, wanted)
    found = first.unionByName(more.where(F.size("_near") > 0)).groupBy(*spot).agg(near.alias("_near"))
    pairs = asked.join(found, spot).select("_qid", F.inline("_near"))
    if exclude_self:
        pairs = pairs.where(F.col("_qid") != F.col("_pid"))
    rank = F.row_number().over(Window.partitionBy("_qid").orderBy("distance", "_pid"))
    ranked = pairs.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select(F.col("_qid").alias(query_id), F.col("_pid").alias(point_id), "distance", "rank")
