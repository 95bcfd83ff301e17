"""Remove passages that earlier documents, or earlier parts of one, already hold.

A window of ``length`` words is repeated if the same words start earlier.  To
find such windows without grouping all of them, each is represented by one
word sequence inside it, chosen by the smallest hash, so equal windows have
equal representatives.  Every partition counts its representatives in a sparse
count-min sketch; the merged sketch never underestimates.  A second pass
groups exactly the windows whose representative is estimated to be repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.llm import texts
from tabml.sources.tables import read_table

#: Counters in each of the sketch's two rows, as a power of two.  The merged
#: sketch keeps one bit of each (2 x 16 MB), whatever the size of the input.
WIDTH_BITS = 27
BLOCK_BITS = 17
_PLACE = np.uint64((1 << 28) - 1)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` values from each position on (positions near the end repeat the last value)."""
    out, span = hashes, 1
    while span < length:
        step = min(span, length - span)
        behind = np.append(out[step:], np.repeat(out[-1:], min(step, len(out))))[: len(out)]
        out = texts.mixed(out * _STEP + behind + np.uint64(span))
        span += step
    return out


def lowest(values: np.ndarray, length: int) -> np.ndarray:
    """Smallest of the ``length`` values from each position on."""
    out, span = values, 1
    while span < length:
        step = min(span, length - span)
        out = np.minimum(out, np.append(out[step:], np.repeat(out[-1:], min(step, len(out))))[: len(out)])
        span += step
    return out


def windows(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word of each window of the texts, its representative's place and hash, and hashes of all words."""
    data, offsets = texts.flat(column)
    starts, ends, first = texts.word_spans(data, offsets, texts.NOT_SPACE)
    n = np.diff(first)
    at = np.flatnonzero(np.arange(len(starts)) + length <= np.repeat(first[1:], n))
    if not len(at):
        return at, at, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    words = texts.word_hashes(data, starts, ends)
    inner = (length + 1) // 2
    grams = runs(words, inner)
    place = (lowest(grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64), length - inner + 1)[at] & _PLACE).astype(np.int64)
    return at, place, grams[place], words


def cells(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The counter of each hash in either row of the sketch."""
    mask = np.uint64((1 << WIDTH_BITS) - 1)
    return (hashes & mask).astype(np.uint32), (hashes >> np.uint64(64 - WIDTH_BITS)).astype(np.uint32)


def sketched(held: list[np.ndarray], repeated: bool = False) -> Iterator[pa.RecordBatch]:
    """Sparse sketch of the hashes of one partition, by block of counters; ``repeated`` counts each twice."""
    for row, counters in enumerate(cells(np.concatenate(held))):
        counters, n = np.unique(counters, return_counts=True)
        cuts = np.searchsorted(counters >> BLOCK_BITS, np.arange((1 << WIDTH_BITS - BLOCK_BITS) + 1))
        block = np.flatnonzero(np.diff(cuts))
        low = counters & ((1 << BLOCK_BITS) - 1) | ((n > 1) | repeated).astype(np.uint32) << 31
        data = [low[cuts[b] : cuts[b + 1]].tobytes() for b in block]
        at = pa.array(block + (row << WIDTH_BITS - BLOCK_BITS), pa.int32())
        yield pa.RecordBatch.from_arrays([at, pa.array(data, pa.binary())], ["block", "counters"])


def merged(parts: DataFrame) -> np.ndarray:
    """Bits of the counters that reach two in the sum of the sketches ``parts``, one line of bytes for each row."""

    def merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(1 << BLOCK_BITS, bool), np.zeros(1 << BLOCK_BITS, bool)
        for batch in batches:
            for part in batch.column("counters"):
                counters = np.frombuffer(part.as_buffer(), np.uint32)
                low = counters & ((1 << BLOCK_BITS) - 1)
                twice[low] |= once[low] | (counters >> 31).astype(bool)
                once[low] = True
        bits = np.packbits(twice, bitorder="little").tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([bits])], ["block", "bits"])

    out = np.zeros((2 << WIDTH_BITS - BLOCK_BITS, 1 << BLOCK_BITS - 3), np.uint8)
    for r in parts.groupBy("block").applyInArrow(merge, "block int, bits binary").toLocalIterator():
        out[r.block] = np.frombuffer(r.bits, np.uint8)
    return out.reshape(2, -1)


def estimated(sketch: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the merged sketch estimates each hash to be repeated; it never misses one that is."""
    likely = np.ones(len(hashes), bool)
    for bits, counter in zip(sketch, cells(hashes)):
        likely &= (bits[counter >> 3] >> (counter & 7).astype(np.uint8) & 1).astype(bool)
    return likely


def repeated_sketch(docs: DataFrame, length: int) -> np.ndarray:
    """Merged sketch of the representatives of all windows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in texts.slices(batches, "text"):
            _, place, hashes, _ = windows(batch.column("text"), length)
            held.append(hashes[np.diff(place, prepend=-1) != 0])
            if sum(map(len, held)) > 4_000_000:
                yield from sketched(held)
                held.clear()
        if held:
            yield from sketched(held)

    return merged(docs.select("text").mapInArrow(count, "block int, counters binary"))


def later_ones(rows: DataFrame, by: list[str]) -> DataFrame:
    """``rows`` (doc_id, start, told and others) but the earliest doc_id and start among equal ``by``; those ``told`` all stay."""
    same = Window.partitionBy(*by, "told").orderBy("doc_id", "start").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("_earliest", F.first(F.struct("doc_id", "start")).over(same))
    return found.where(F.col("told") | ~F.struct("doc_id", "start").eqNullSafe(F.col("_earliest"))).drop("_earliest")


def spread_told(rows: DataFrame) -> DataFrame:
    """``rows`` with a key of their own for those ``told``, which need no partner."""
    return rows.withColumn("key", F.when(F.col("told"), F.xxhash64("doc_id", "content", "start")).otherwise(F.col("key")))


def repeats(docs: DataFrame, length: int) -> DataFrame:
    """Rows (doc_id, content, start, stop): words covered by windows of ``docs`` (doc_id, content, text) that start earlier."""
    shared = docs.sparkSession.sparkContext.broadcast(repeated_sketch(docs, length))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = shared.value
        for batch in texts.slices(batches, "text"):
            at, place, hashes, words = windows(batch.column("text"), length)
            if not len(at):
                continue
            likely = estimated(sketch, hashes)
            at, place, hashes = at[likely], place[likely], hashes[likely]
            if not len(at):
                continue
            data, offsets = texts.flat(batch.column("text"))
            first = texts.word_spans(data, offsets, texts.NOT_SPACE)[2]
            doc = np.searchsorted(first, at, side="right") - 1
            start = at - first[doc]
            ids = batch.column("doc_id")
            order = pc.rank(ids, null_placement="at_start", tiebreaker="dense").to_numpy().astype(np.int64)[doc]
            whole = runs(words, length)[at]
            # Of equal windows in this slice only the earliest goes on; the others are repeats already.
            by = np.lexsort((start, order, whole))
            new = np.ones(len(by), bool)
            new[1:] = np.diff(whole[by]) != 0
            head = by[np.flatnonzero(new)[np.cumsum(new) - 1]]
            later = ~new & ((order[by] != order[head]) | (start[by] != start[head]))
            # Windows that follow each other make one row: those sent on if they share their representative.
            sent, told = np.sort(by[new]), np.sort(by[later])
            a = np.flatnonzero((np.diff(at[sent], prepend=-2) != 1) | (np.diff(place[sent], prepend=-1) != 0))
            split = (np.diff(at[told], prepend=-2) != 1) | (np.diff(doc[told], prepend=-1) != 0)
            c = np.flatnonzero(split)
            last = told[np.append(c[1:], len(told)) - 1] if len(told) else told
            lead, c = sent[a], told[c]
            row = np.concatenate([lead, c])
            take = pa.array(doc[row])
            bounds = np.concatenate([a, np.arange(len(c) + 1) + len(sent)]).astype(np.int32)
            checks = np.concatenate([whole[sent], np.zeros(len(c), np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(take),
                    batch.column("content").take(take),
                    pa.array(start[row], pa.int32()),
                    pa.array(np.concatenate([start[lead], start[last]]) + length, pa.int32()),
                    pa.array(np.arange(len(row)) >= len(lead)),
                    pa.array(hashes[row].view(np.int64)),
                    pa.array(place[row] - at[row], pa.int32()),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(checks)),
                ],
                ["doc_id", "content", "start", "stop", "told", "key", "shift", "checks"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, content long, start int, stop int, told boolean, key long, shift int, checks array<long>"
    found = spread_told(docs.select("doc_id", "content", "text").mapInArrow(collect, schema)).repartition("key")
    # Equal windows have equal representatives at the same place in them, and the same hash of all words.
    single = found.select("*", F.posexplode("checks").alias("i", "check")).drop("checks")
    single = single.withColumns({c: F.expr(f"{c} {'-' if c == 'shift' else '+'} i") for c in ("start", "stop", "shift")})
    return later_ones(single, ["key", "shift", "check"]).select("doc_id", "content", "start", "stop")


def remove_repeats(docs: DataFrame, length: int = 20) -> DataFrame:
    """``docs`` with n_words, n_removed and kept: each ``text`` without the words of repeated passages.

    A word goes if it lies in a window of ``length`` words (runs without white
    space) that also starts earlier: in a document of smaller doc_id, or before
    in the same one; a null doc_id comes first, and rows that share doc_id and
    text are one document.  kept has the other words joined by one space.
    Shorter texts keep all words; null and empty texts give an empty one.
    Input columns named like a new one are replaced.
    """
    names, content, passages = docs.columns, texts.unused(docs, "_content"), texts.unused(docs, "_spans")
    docs = docs.withColumn(content, F.xxhash64("text"))
    covered = repeats(docs.select("doc_id", F.col(content).alias("content"), "text"), length)
    span = F.shiftleft(F.col("start").cast("long"), 32).bitwiseOR(F.col("stop").cast("long"))
    covered = covered.groupBy("doc_id", "content").agg(F.collect_set(span).alias(passages))
    same = docs.doc_id.eqNullSafe(covered.doc_id) & (docs[content] == covered.content)
    joined = docs.join(covered, same, "left").select(*(docs[c] for c in names), covered[passages])

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        data, starts, ends, first = texts.joined_words(*texts.flat(batch.column("text")))
        spans = batch.column(passages)
        doc = pc.list_parent_indices(spans)
        at, value = first[doc.to_numpy()], spans.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        depth = np.zeros(len(starts) + 1, np.int64)
        np.add.at(depth, at + (value >> 32), 1)
        np.add.at(depth, at + (value & 0xFFFFFFFF), -1)
        gone = np.cumsum(depth)[:-1] > 0
        removed = np.concatenate([[0], np.cumsum(gone)])
        left = np.flatnonzero(~gone)
        leads = np.ones(len(left), bool)
        owner = np.searchsorted(first, left, side="right")
        leads[1:] = np.diff(owner) != 0
        edge = np.zeros(len(data) + 1, np.int8)
        np.add.at(edge, starts[left] - ~leads, 1)
        np.add.at(edge, ends[left], -1)
        kept = np.cumsum(edge[:-1], dtype=np.int8) > 0
        offsets = np.concatenate([[0], np.cumsum(kept)])[np.append(starts, len(data))[first]].astype(np.int32)
        text = pa.Array.from_buffers(pa.string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data[kept])])
        return [pa.array(np.diff(first), pa.int64()), pa.array(removed[first[1:]] - removed[first[:-1]], pa.int64()), text]

    return texts.map_texts(joined, compute, "n_words long, n_removed long, kept string", also=[passages])


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat earlier passages of 20 words, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = remove_repeats(docs, length=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
