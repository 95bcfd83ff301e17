"""Approximate nearest neighbours by a small-world graph per shard.

Each shard's vectors form a hierarchical navigable small world: every vector
links to near ones in different directions, and the graphs of ever smaller
random parts of the shard lie above it, as ways in.  The graph is kept as flat
arrays of neighbour numbers, one for each vector and layer, in a table.  A
question is searched in every shard, and the shards' results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.llm.vectors import finite, matrix, meet, met, packed, shard_count
from tabml.session import ensure_checkpoint_dir
from tabml.sources.tables import read_table

#: Links that a vector makes, those it keeps at most, and candidates held by a search.
LINKS, MOST_LINKS, BEAM = 16, 32, 96
#: Vectors from which a search enters the next layer.
WAYS = 8
#: Each layer holds this share of the one below; the top layer is searched whole.
SHRINK, TOP = 16, 256


class Graph:
    """Vectors of length 1, and the neighbours of each in every layer (-1: none); a layer holds the first vectors."""

    def __init__(self, unit: np.ndarray, layers: list[np.ndarray] | None = None) -> None:
        self.unit = unit.astype(np.float32)
        self.layers = layers or self.grow()

    def grow(self) -> list[np.ndarray]:
        """Link the vectors in their order; upper layers are the graphs of the first vectors."""
        n, layers = len(self.unit), []
        links = np.full((n, MOST_LINKS), -1, np.int32)
        sizes = {s for k in range(1, 9) if (s := n // SHRINK**k) >= TOP}
        done = 0
        while done < n:
            stop = min(n, max(TOP, done + min(1024, done // 2)), *(s for s in sizes if s > done))
            new = np.arange(done, stop)
            near = self.unit[new] @ self.unit[new].T
            np.fill_diagonal(near, -np.inf)
            own = np.argsort(-near, axis=1)[:, :BEAM // 2]
            candidates, scores = new[own], np.take_along_axis(near, own, axis=1)
            if done:
                known, far = self.search(self.unit[new], [*layers, links[:done]], BEAM // 2)
                candidates, scores = np.hstack([known, candidates]), np.hstack([far, scores])
            links[new, :LINKS] = self.diverse(new, candidates, scores, LINKS)
            self.link_back(links, new)
            done = stop
            if done in sizes:
                layers.append(links[:done].copy())
        return [*layers, links]

    def diverse(self, rows: np.ndarray, others: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
        """For each row up to ``most`` of ``others``, nearest first, none nearer to a chosen one than to the row."""
        order = np.argsort(-np.where(others == rows[:, None], -np.inf, scores), axis=1, kind="stable")
        others, scores = np.take_along_axis(others, order, axis=1), np.take_along_axis(scores, order, axis=1)
        chosen = np.full((len(rows), most), -1, np.int32)
        for a in range(0, len(rows), 256):
            part = self.unit[others[a : a + 256]]
            between = part @ part.transpose(0, 2, 1)
            open_ = (others[a : a + 256] >= 0) & (others[a : a + 256] != rows[a : a + 256, None]) & np.isfinite(scores[a : a + 256])
            count = np.zeros(len(part), int)
            for j in range(others.shape[1]):
                takes = np.flatnonzero(open_[:, j] & (count < most))
                chosen[a + takes, count[takes]] = others[a + takes, j]
                count[takes] += 1
                open_[takes] &= between[takes, j] <= scores[a + takes]
        return chosen

    def link_back(self, links: np.ndarray, new: np.ndarray) -> None:
        """Link the new vectors' neighbours to them too; full lists keep their diverse part."""
        source, target = np.repeat(new, LINKS), links[new, :LINKS].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        turn = np.arange(len(target)) - np.searchsorted(target, target)
        for t in range(0, int(turn.max(initial=-1)) + 1, LINKS):
            now = (turn >= t) & (turn < t + LINKS)
            rows, at = np.unique(target[now], return_inverse=True)
            more = np.full((len(rows), LINKS), -1, np.int32)
            more[at, turn[now] - t] = source[now]
            more[(more[:, :, None] == links[rows][:, None]).any(2)] = -1
            both = np.hstack([links[rows], more])
            count = (both >= 0).sum(1)
            packed_ = np.take_along_axis(both, np.argsort(both < 0, axis=1, kind="stable"), axis=1)
            links[rows] = packed_[:, :MOST_LINKS]
            full = np.flatnonzero(count > MOST_LINKS)
            if len(full):
                scores = np.einsum("rd,rcd->rc", self.unit[rows[full]], self.unit[packed_[full]])
                scores = np.where(packed_[full] >= 0, scores, -np.inf)
                links[rows[full]] = self.diverse(rows[full], packed_[full], scores, MOST_LINKS)

    def search(self, asked: np.ndarray, layers: list[np.ndarray], beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest vectors found for each of ``asked`` and their cosines, nearest first (-1: none)."""
        top = len(layers[0])
        size = max(1, min(512, (32 << 20) // max(len(layers[-1]), 16 * top)))
        found = []
        for a in range(0, len(asked), size):
            part = asked[a : a + size].astype(np.float32)
            near = part @ self.unit[: min(top, TOP)].T
            best = np.argsort(-near, axis=1)[:, : beam if len(layers) == 1 else WAYS]
            held = best.astype(np.int32), np.take_along_axis(near, best, axis=1)
            for depth, links in enumerate(layers):
                held = self.walk(part, links, *held, beam if depth == len(layers) - 1 else WAYS)
            found.append(held)
        return tuple(np.concatenate(x) for x in zip(*found))

    def walk(self, asked: np.ndarray, links: np.ndarray, ids: np.ndarray, scores: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Follow the links of the nearest vectors not yet followed, until none of the ``beam`` best is left."""
        n, start = len(asked), ids.shape[1]
        held = np.full((n, beam), -1, np.int32)
        near = np.full((n, beam), -np.inf, np.float32)
        held[:, : min(start, beam)], near[:, : min(start, beam)] = ids[:, :beam], scores[:, :beam]
        followed = held < 0
        seen = np.zeros((n, len(links) + 1), bool)
        np.put_along_axis(seen, held, True, axis=1)
        seen[:, -1] = True  # the place of -1
        rows = np.arange(n)
        while len(rows):
            step = np.where(followed[rows], -np.inf, near[rows]).argmax(1)
            going = ~followed[rows, step]
            rows, step = rows[going], step[going]
            followed[rows, step] = True
            nexts = links[held[rows, step]]
            fresh = ~seen[rows[:, None], nexts]
            seen[rows[:, None], nexts] = True
            more = np.einsum("rcd,rd->rc", self.unit[nexts], asked[rows])
            more = np.where(fresh, more, -np.inf)
            all_near = np.hstack([near[rows], more])
            best = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
            near[rows] = np.take_along_axis(all_near, best, axis=1)
            held[rows] = np.take_along_axis(np.hstack([held[rows], nexts]), best, axis=1)
            followed[rows] = np.take_along_axis(np.hstack([followed[rows], ~fresh]), best, axis=1)
        order = np.argsort(-near, axis=1, kind="stable")
        near = np.take_along_axis(near, order, axis=1)
        return np.where(np.isfinite(near), np.take_along_axis(held, order, axis=1), -1), near

    def flat(self) -> list[bytes]:
        """The neighbours of each vector in all layers that hold it, the lowest first."""
        return [b"".join(links[i].tobytes() for links in reversed(self.layers) if i < len(links)) for i in range(len(self.unit))]

    @classmethod
    def of(cls, unit: np.ndarray, flat: list[bytes]) -> Graph:
        """A graph from the neighbours that :meth:`flat` gave."""
        step, layers, n = 4 * MOST_LINKS, [], len(flat)
        while n:
            at = step * len(layers)
            layers.append(np.frombuffer(b"".join(f[at : at + step] for f in flat[:n]), np.int32).reshape(n, MOST_LINKS))
            n = sum(len(f) > at + step for f in flat)
        return cls(unit, layers[::-1])


def scaled(vectors: np.ndarray) -> np.ndarray:
    """The vectors by powers of two, which change no cosine, so that squares neither vanish nor overflow."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1))[1][:, None])


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(-1))


def index_vectors(rows: DataFrame, shards: int, kept: int) -> DataFrame:
    """The graphs of all shards as a table: size, shard, id (place in the shard), vector, links and members.

    ``rows`` has id, size and vector.  Equal vectors are indexed once, with their ``kept`` smallest ids as members.
    """
    place = F.row_number().over(Window.partitionBy("size", "vector").orderBy("id"))
    some = rows.withColumn("place", place).where(F.col("place") <= kept)
    nodes = some.groupBy("size", "vector").agg(F.sort_array(F.collect_list("id")).alias("members"))
    nodes = nodes.withColumn("order", F.xxhash64("vector")).withColumn("shard", F.pmod(F.xxhash64("order"), F.lit(shards)).cast("int"))
    nodes = nodes.repartition(4 * shards, "size", "shard").sortWithinPartitions("size", "shard", "order")

    def graph(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        vectors = scaled(matrix(table["vector"].combine_chunks()))
        links = pa.array(Graph(vectors / lengths(vectors)[:, None]).flat(), pa.binary())
        columns = [table["size"], table["shard"], pa.array(np.arange(len(links))), table["vector"], links, table["members"]]
        yield from pa.table(columns, ["size", "shard", "id", "vector", "links", "members"]).to_batches(max_chunksize=10_000)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []
        for batch in batches:
            size, shard = batch.column("size").to_numpy(), batch.column("shard").to_numpy()
            cuts = (np.flatnonzero((np.diff(size) != 0) | (np.diff(shard) != 0)) + 1).tolist()
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                if a < b:
                    if (size[a], shard[a]) != now and held:
                        yield from graph(held)
                        held = []
                    now = (size[a], shard[a])
                    held.append(batch.slice(a, b - a))
        if held:
            yield from graph(held)

    return nodes.mapInArrow(build, "size int, shard int, id long, vector binary, links binary, members array<long>")


def search_shards(index: DataFrame, questions: DataFrame, shards: int, wanted: int) -> DataFrame:
    """query_id, vec_id and score of each shard's ``wanted`` nearest rows to each of ``questions`` (id, size, vector)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held, asked in met(batches):
            if held is not None:
                vectors = scaled(matrix(held.column("vector")))
                norms = lengths(vectors)
                graph = Graph.of(vectors / norms[:, None], held.column("links").to_pylist())
                members, ends = held.column("members").flatten().to_numpy(), held.column("members").offsets.to_numpy()
                ends = ends - ends[0]
            ask = scaled(matrix(asked.column("vector")))
            own = lengths(ask)
            near, _ = graph.search(ask / own[:, None], graph.layers, BEAM)
            found = []
            for i, query in enumerate(asked.column("id").to_pylist()):
                nodes = near[i][near[i] >= 0][: 2 * wanted + 2]
                scores = (vectors[nodes] * ask[i]).sum(1) / (norms[nodes] * own[i])
                ids = np.concatenate([members[ends[j] : ends[j + 1]] for j in nodes])
                scores = np.repeat(scores, ends[nodes + 1] - ends[nodes])
                ids, scores = ids[ids != query], scores[ids != query]
                best = np.lexsort([ids, -scores])[:wanted]
                found.append((np.full(len(best), query), ids[best], scores[best]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["query_id", "vec_id", "score"])

    return meet(index, questions, shards).mapInArrow(search, "query_id long, vec_id long, score double")


def nearest_neighbours(vectors: DataFrame, is_query: Column, wanted: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``wanted`` nearest rows found for each query.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on it.  A
    query's candidates are all rows but its own, the nearest has the largest
    cosine in double precision, ties go to the smaller vec_id.  The search is
    approximate: it finds well over nine tenths of the true neighbours, and the scores
    it gives are exact.  Rows without id take no part, nor do vectors that are null, empty, zero or hold null or
    non-finite components; vectors of different lengths don't meet.  Rows of
    one vec_id count as one.  An empty table gives no row.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    sound = finite() & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    rows = packed(vectors.where(sound).select(F.col("vec_id").cast("long").alias("id"), "embedding", F.coalesce(is_query, F.lit(False)).alias("asks")))
    rows = rows.groupBy("id").agg(F.min(F.struct("size", "vector", "asks")).alias("row")).select("id", "row.*").checkpoint()
    shards = shard_count(rows.count())
    index = index_vectors(rows, shards, wanted + 1).checkpoint()
    found = search_shards(index, rows.where("asks").drop("asks"), shards, wanted)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= wanted).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest rows found for every fiftieth embedding."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
