"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Of two fingerprints at most 4 bits apart, either the lower halves are at most
2 bits apart or the upper halves at most 1.  The anchors of a half are the
words of a covering code: a perfect Golay code on 23 bits, a perfect Hamming
code on 7 and the 2 bits left.  Each fingerprint lives at the anchor that
covers it and also visits every anchor that covers a half within the
threshold, so a pair always meets at the anchor of either one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm import texts
from tabml.llm.components import connected_components
from tabml.session import ensure_checkpoint_dir
from tabml.sources.tables import read_table


def fingerprints(docs: DataFrame, words: int = 4, keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with the SimHash fingerprint (long) of each whole ``text``.

    A bit is set if it is in over half the hashes of the text's shingles of
    ``words`` words, A-Z in lower case, repeats included; a shorter text is one
    shingle, and one without words, empty or null has fingerprint 0.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        from xxhash import xxh64_intdigest

        data, offsets = texts.flat(batch.column("text"))
        joined, starts, ends, first = texts.joined_words(texts.LOWER[data], offsets)
        raw, out = joined.tobytes(), np.zeros(batch.num_rows, np.uint64)
        a_s, b_s = starts.tolist(), ends.tolist()
        for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
            if a < b:
                last = max(a + 1, b - words + 1)
                n, stops = last - a, b_s[min(a + words, b) - 1 : b]
                hashes = np.fromiter((xxh64_intdigest(raw[s:e], 42) for s, e in zip(a_s[a:last], stops)), np.uint64, n)
                bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
                ones = sum(bits[k : k + 255].sum(0, dtype=np.uint8).astype(np.int64) for k in range(0, n, 255))
                out[i] = np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0]
        return [pa.array(out.view(np.int64))]

    return texts.map_texts(docs, compute, "fingerprint long", keep)


class PerfectCode:
    """A perfect cyclic code of ``bits`` bits that corrects ``radius`` errors."""

    def __init__(self, bits: int, generator: int, radius: int) -> None:
        self.checks = generator.bit_length() - 1
        remainders = []
        for i in range(bits):
            value = 1 << i
            while value.bit_length() > self.checks:
                value ^= generator << (value.bit_length() - 1 - self.checks)
            remainders.append(value)
        self.remainder = np.zeros(1 << bits, np.uint16)
        for i, r in enumerate(remainders):
            self.remainder[1 << i : 2 << i] = self.remainder[: 1 << i] ^ r
        self.error = np.zeros(1 << self.checks, np.uint32)
        for k in range(radius + 1):
            for places in combinations(range(bits), k):
                self.error[np.bitwise_xor.reduce([remainders[i] for i in places] or [0])] = sum(1 << i for i in places)

    def word(self, x: np.ndarray) -> np.ndarray:
        """Number of the code word that covers ``x``."""
        return (x ^ self.error[self.remainder[x]]) >> self.checks


@lru_cache(maxsize=1)
def codes() -> tuple[PerfectCode, PerfectCode]:
    return PerfectCode(23, 0b110001110101, 3), PerfectCode(7, 0b1011, 1)


def anchor(half: np.ndarray) -> np.ndarray:
    """The anchor, below 2**18, that covers each 32-bit half."""
    golay, hamming = codes()
    return golay.word(half & 0x7FFFFF) << 6 | hamming.word(half >> 23 & 0x7F) << 2 | half >> 30


def anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per fingerprint at home, and one for each anchor that it visits."""
    flips = [np.array([sum(1 << i for i in p) for k in range(t + 1) for p in combinations(range(32), k)], np.uint32) for t in (2, 1)]
    for batch in batches:
        for a in range(0, batch.num_rows, 4096):
            prints = batch.column(0).slice(a, 4096).to_numpy(zero_copy_only=False).view(np.uint64)
            for side in (0, 1):
                half = (prints >> np.uint64(32 * side)).astype(np.uint32)
                near = np.sort(anchor(half[:, None] ^ flips[side]), axis=1)
                new = np.ones(near.shape, bool)
                new[:, 1:] = near[:, 1:] != near[:, :-1]
                row = np.nonzero(new)[0]
                at = np.concatenate([anchor(half), near[new]]).astype(np.int32) | side << 18
                visits = np.arange(len(at)) >= len(half)
                both = np.concatenate([prints, prints[row]]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(visits), pa.array(both)], ["at", "visits", "x"])


class Linker:
    """Joins the residents of one anchor as visitors that link to them come by.

    Instead of all pairs it gives each visitor's link to one resident, and one
    link each time a group of residents joins another, which keeps the same
    components.
    """

    def __init__(self, homes: np.ndarray, bits: int) -> None:
        self.homes, self.bits, self.label = homes, bits, np.arange(len(homes))

    def links(self, visitors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        size = max(1, (1 << 20) // max(1, len(self.homes)))
        for a in range(0, len(visitors), size):
            some = visitors[a : a + size]
            near = np.bitwise_count(some[:, None] ^ self.homes) <= self.bits
            hits = near.sum(1)
            some, near = some[hits > 0], near[hits > 0]
            if not len(some):
                continue
            yield some, self.homes[near.argmax(1)]
            near = near[near.sum(1) > 1]
            while len(near):
                low = np.where(near, self.label, len(self.label)).min(1)
                label = np.minimum(self.label, np.where(near, low[:, None], len(self.label)).min(0))
                changed = label != self.label
                if not changed.any():
                    break
                old, new = np.unique(np.stack([self.label[changed], label[changed]]), axis=1)
                yield self.homes[old], self.homes[new]
                self.label = label


def linked_prints(prints: DataFrame, bits: int = 4) -> DataFrame:
    """Links (a, b) that tie together all ``prints`` (one long column, distinct) at most ``bits`` <= 4 bits apart."""
    if not 0 <= bits <= 4:
        raise ValueError("the anchors cover distances up to 4 bits")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, homes, linker = -1, [], None
        for batch in batches:
            at, visits = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            x = batch.column(2).to_numpy().view(np.uint64)
            cuts = np.flatnonzero((np.diff(at) != 0) | (np.diff(visits.astype(np.int8)) != 0)) + 1
            found = []
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(at)]):
                if at[a] != now:
                    now, homes, linker = at[a], [], None
                if not visits[a]:
                    homes.append(x[a:b].copy())
                elif homes:
                    linker = linker or Linker(np.concatenate(homes), bits)
                    if len(linker.homes) > 1 or b - a > 1:
                        found += linker.links(x[a:b])
            if found:
                a, b = (np.concatenate(side) for side in zip(*found))
                pairs = np.unique(np.stack([a, b])[:, a != b], axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    rows = prints.mapInArrow(anchor_rows, "at int, visits boolean, x long")
    return rows.repartition("at").sortWithinPartitions("at", "visits").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 4, bits: int = 4) -> DataFrame:
    """doc_id, fingerprint (long) and component_id for each row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id among the documents that can be reached
    over fingerprints at most ``bits`` bits apart.  Equal fingerprints count as
    one, so copies cost nothing; texts without words are all alike.  A null
    doc_id is only chosen when a component has no other.  Other columns of
    ``docs`` are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs.select("doc_id", "text"), words, keep=["doc_id"]).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    component = connected_components(linked_prints(distinct.select("fingerprint"), bits))
    grouped = distinct.join(component, distinct.fingerprint == component.node, "left")
    grouped = grouped.select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    lowest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = grouped.join(lowest, "component").select("fingerprint", "component_id").checkpoint()
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document and the group of near-duplicates it belongs to."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = near_duplicates(docs, words=4, bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
