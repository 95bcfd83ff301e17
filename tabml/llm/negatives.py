"""Hard negatives by a secondary sort.

An anchor's positives are its nearest vectors of the same label.  A hard
negative of a positive has another label and scores a good part of the
positive's score, but less than it.  Scores are packed into keys (anchor,
descending score, id) and sorted on their way to the anchor's task, which reads
them once: a positive opens a window, and negatives that fall into open windows
are given out as they pass, so no anchor's candidates are ever held.
"""

from __future__ import annotations

from collections.abc import Iterator
from struct import pack, unpack
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabml.llm.vectors import finite, matrix, meet, met, packed, shard_count
from tabml.session import ensure_checkpoint_dir

#: Anchor, score turned round, negative or positive, id: bytes that sort like the numbers.
KEY = ">QQ?Q"
MIDDLE = 1 << 63
#: Anchors scored at once, at most; with a full shard their scores take 32 MB.
BLOCK = 4 << 20


def whole(vectors: np.ndarray) -> np.ndarray:
    """Components in steps of 1/256, rounded down."""
    return np.nan_to_num(np.floor(256 * vectors))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; those beyond 64 bits become the nearest end of their range."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    exact = [np.frompyfunc(int, 1, 1)(x) for x in (a, b)]
    return np.clip(exact[0] @ exact[1].T, -MIDDLE, MIDDLE - 1).astype(np.int64)


def window(score: int, low: int, high: int) -> tuple[int, int]:
    """The whole numbers from ``low`` to ``high`` percent of ``score``."""
    return -(-low * score // 100), high * score // 100


def nearest_alike(rows: DataFrame, anchors: DataFrame, shards: int, positives: int) -> DataFrame:
    """anchor, id and score of each anchor's first ``positives`` other vectors of its label."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held, asked in met(batches):
            if held is not None:
                ids, labels, values = held.column("id").to_numpy(), held.column("label").to_numpy(), whole(matrix(held.column("vector")))
            found = []
            for i in range(0, asked.num_rows, max(1, BLOCK // len(ids))):
                part = asked.slice(i, max(1, BLOCK // len(ids)))
                scores = products(whole(matrix(part.column("vector"))), values)
                for anchor, label, row in zip(part.column("id").to_pylist(), part.column("label").to_pylist(), scores):
                    alike = np.flatnonzero((labels == label) & (ids != anchor))
                    best = alike[np.argsort(~row[alike], kind="stable")[:positives]]  # ~x turns the order round
                    found.append((np.full(len(best), anchor), ids[best], row[best]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["anchor", "id", "score"])

    found = meet(rows, anchors, shards).mapInArrow(search, "anchor long, id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc("score"), "id"))
    return found.withColumn("place", place).where(F.col("place") <= positives).drop("place")


def in_windows(rows: DataFrame, anchors: DataFrame, shards: int, low: int, high: int, negatives: int) -> DataFrame:
    """anchor, id and score of the vectors that may be among the first ``negatives`` of a window.

    ``anchors`` have their positives' ``scores``.  Each shard leaves out what it
    can tell to be too far down, before anything is shuffled.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held, asked in met(batches):
            if held is not None:
                ids, labels, values = held.column("id").to_numpy(), held.column("label").to_numpy(), whole(matrix(held.column("vector")))
            found = []
            for i in range(0, asked.num_rows, max(1, BLOCK // len(ids))):
                part = asked.slice(i, max(1, BLOCK // len(ids)))
                scores = products(whole(matrix(part.column("vector"))), values)
                for anchor, label, positive, row in zip(*(part.column(c).to_pylist() for c in ("id", "label", "scores")), scores):
                    other = np.flatnonzero((labels != label) & (ids != anchor))
                    other = other[np.argsort(~row[other], kind="stable")]
                    falling = ~row[other]
                    taken = [np.zeros(0, np.int64)]
                    for score in set(positive):
                        least, most = window(score, low, high)
                        first, end = np.searchsorted(falling, ~most), np.searchsorted(falling, ~least, side="right")
                        taken.append(other[first : min(end, first + negatives)])
                    best = np.unique(np.concatenate(taken))
                    found.append((np.full(len(best), anchor), ids[best], row[best]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["anchor", "id", "score"])

    return meet(rows, anchors, shards).mapInArrow(search, "anchor long, id long, score long")


def streamed(keys: Iterator[tuple[bytes, None]], low: int, high: int, negatives: int) -> Iterator[tuple]:
    """Rows (anchor, positive, rank, negative, their scores) from sorted keys; only the open windows are held."""
    now, windows = None, []
    for key, _ in keys:
        anchor, turned, is_negative, other = unpack(KEY, key)
        score, other = MIDDLE - 1 - turned, other - MIDDLE
        if anchor != now:
            now, windows = anchor, []
        if not is_negative:
            windows.append([other, score, *window(score, low, high), 0])
            continue
        for opened in windows:
            positive, best, least, most, given = opened
            if least <= score <= most and given < negatives:
                opened[4] += 1
                yield anchor - MIDDLE, positive, given + 1, other, best, score


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """The first ``negatives`` hard negatives for each anchor and positive.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` is a condition on
    it.  A score is the inner product of components in steps of 1/256, a whole number; higher ones
    come first, ties by smaller vec_id.  Positives are the anchor's first
    ``positives`` vectors of its label, negatives those of another label with
    ``low`` to ``high`` percent of the positive's score.  Rows without id or label, and vectors that are null,
    empty or hold null or non-finite components, take no part; vectors of
    different lengths don't meet.  Rows of one vec_id count as one, that
    of the smallest label.  An anchor without positives gives no row, nor does an empty table.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    sound = finite() & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    columns = [F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "embedding"]
    rows = packed(vectors.where(sound).select(*columns, F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "size", "vector", "is_anchor")).alias("row")).select("id", "row.*").checkpoint()
    shards = shard_count(rows.count())
    anchors = rows.where("is_anchor").drop("is_anchor")
    rows = rows.drop("is_anchor").withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    alike = nearest_alike(rows, anchors, shards, positives).checkpoint()
    scores = alike.groupBy("anchor").agg(F.collect_list("score").alias("scores"))
    asked = anchors.join(scores, anchors["id"] == scores["anchor"]).drop("anchor")
    others = in_windows(rows, asked, shards, low, high, negatives)

    def key(row: tuple) -> tuple[bytes, None]:
        anchor, other, score, is_negative = row
        return pack(KEY, anchor + MIDDLE, MIDDLE - 1 - score, is_negative, other + MIDDLE), None

    pairs = alike.withColumn("is_negative", F.lit(False)).union(others.withColumn("is_negative", F.lit(True)))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_order = pairs.rdd.map(key).repartitionAndSortWithinPartitions(parts, lambda k: crc32(k[:8]))
    found = in_order.mapPartitions(lambda keys: streamed(keys, low, high, negatives))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return spark.createDataFrame(found, schema, verifySchema=False)
