"""Find benchmark passages inside training documents with suffix arrays.

Each slice of the training texts is a shard with its own suffix array over
words.  Every suffix of every benchmark text is looked up in it by binary
search; hits that continue each other join into the longest verbatim matches.
Documents of which enough words lie in such matches are contaminated.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm import texts
from tabml.sources.tables import read_table

MATCHES = "array<struct<item:string,start:int,length:int>>"
#: Benchmark bytes that one pass holds in each task; larger benchmarks take more passes.
BLOCK_BYTES = 16 << 20


@dataclass(frozen=True)
class Suffixes:
    """Benchmark suffixes: the first words of each as indexes of ``words`` counted from 1, padded with 0."""

    words: np.ndarray
    windows: np.ndarray
    widths: np.ndarray
    items: np.ndarray
    at: np.ndarray
    names: list[str]


def suffixes_of(names: list[str], benchmark: list[str], length: int) -> Suffixes:
    """Suffixes of at least ``length`` words, or the whole text where it has fewer."""
    data, offsets = texts.flat(pa.array(benchmark, pa.string()))
    data = texts.LOWER[data]
    starts, ends, first = texts.word_spans(data, offsets, texts.WORD_BYTES)
    hashes = texts.word_hashes(data, starts, ends)
    words = np.unique(hashes)
    ids = np.append(np.searchsorted(words, hashes) + 1, np.zeros(length, np.int64))
    counts = np.diff(first)
    widths = np.minimum(counts, length)
    n = np.where(counts > 0, counts - widths + 1, 0)
    items = np.repeat(np.arange(len(names)), n)
    at = np.arange(len(items)) - np.repeat(np.cumsum(n) - n, n)
    windows = ids[(first[items] + at)[:, None] + np.arange(length)]
    windows[np.arange(length) >= widths[items][:, None]] = 0
    return Suffixes(words, windows, widths[items], items, at, names)


def suffix_array(ids: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``ids`` in the order of the ``depth`` values from there on (0 stands beyond the end)."""
    rank, span = ids.astype(np.int64), 1
    while span < depth and len(rank):
        step = min(span, depth - span)
        tail = np.zeros_like(rank)
        tail[:-step] = rank[step:]
        rank = np.unique(rank * (int(rank.max()) + 1) + tail, return_inverse=True)[1]
        span += step
    return np.argsort(rank, kind="stable")


def search(ids: np.ndarray, order: np.ndarray, sought: Suffixes, after: bool) -> np.ndarray:
    """For each suffix, how many of the sorted positions come before its first words, or with ``after`` not behind them."""
    depth = sought.windows.shape[1]
    padded = np.append(ids, np.zeros(depth, ids.dtype))
    counted = np.arange(depth) < sought.widths[:, None]
    row = np.arange(len(sought.widths))
    low, high = np.zeros(len(row), np.int64), np.full(len(row), len(order))
    while (open_ := low < high).any():
        middle = np.minimum((low + high) // 2, len(order) - 1)
        here = padded[order[middle][:, None] + np.arange(depth)]
        differs = (here != sought.windows) & counted
        k = differs.argmax(1)
        right = np.where(differs.any(1), here[row, k] < sought.windows[row, k], after)
        low, high = np.where(open_ & right, middle + 1, low), np.where(open_ & ~right, middle, high)
    return low


def matcher(sought: Suffixes) -> Callable[[pa.RecordBatch], Sequence[pa.Array]]:
    """Word count and longest verbatim matches of each text of a slice."""
    shortest = int(sought.widths.min()) if len(sought.widths) else 1

    def compute(batch: pa.RecordBatch) -> Sequence[pa.Array]:
        data, offsets = texts.flat(batch.column("text"))
        data = texts.LOWER[data]
        starts, ends, first = texts.word_spans(data, offsets, texts.WORD_BYTES)
        counts = np.diff(first)
        none = pa.array([[]] * batch.num_rows, MATCH_TYPE)
        if not len(starts) or not len(sought.words):
            return pa.array(counts, pa.int64()), none
        hashes = texts.word_hashes(data, starts, ends)
        k = np.minimum(np.searchsorted(sought.words, hashes), len(sought.words) - 1)
        ids = np.where(sought.words[k] == hashes, k + 1, 0)
        # A match has known words only, so what remains are runs of known words that are long enough.
        known = ids > 0
        stops = ~known
        stops[first[first < len(ids)]] = True
        breaks = np.flatnonzero(stops)
        head = known.copy()
        head[1:] &= ~known[:-1]
        inner = first[(first > 0) & (first < len(ids))]
        head[inner] |= known[inner]
        heads = np.flatnonzero(head)
        following = np.searchsorted(breaks, heads, side="right")
        tails = np.append(breaks, len(ids))[following]
        long = tails - heads >= shortest
        heads, sizes = heads[long], (tails - heads)[long]
        if not len(heads):
            return pa.array(counts, pa.int64()), none
        # Runs one behind the other, each followed by a 0.
        begin = np.cumsum(sizes + 1) - sizes - 1
        place = np.arange(int(sizes.sum())) + np.repeat(np.arange(len(heads)), sizes)
        source = place - np.repeat(begin, sizes) + np.repeat(heads, sizes)
        shard = np.zeros(int(sizes.sum()) + len(heads), np.int64)
        shard[place] = ids[source]
        word = np.zeros(len(shard), np.int64)
        word[place] = source
        order = suffix_array(shard, sought.windows.shape[1])
        low, high = search(shard, order, sought, after=False), search(shard, order, sought, after=True)
        hits = high - low
        if not hits.any():
            return pa.array(counts, pa.int64()), none
        q = np.repeat(np.arange(len(hits)), hits)
        at = word[order[np.arange(len(q)) - np.repeat(np.cumsum(hits) - hits, hits) + np.repeat(low, hits)]]
        doc = np.searchsorted(first, at, side="right") - 1
        item, shift = sought.items[q], at - sought.at[q]
        by = np.lexsort((at, shift, item, doc))
        q, at, doc, item, shift = q[by], at[by], doc[by], item[by], shift[by]
        new = np.ones(len(q), bool)
        new[1:] = (np.diff(doc) != 0) | (np.diff(item) != 0) | (np.diff(shift) != 0) | (np.diff(at) != 1)
        begins = np.flatnonzero(new)
        length = np.diff(np.append(begins, len(q))) - 1 + sought.widths[q[begins]]
        found = pa.StructArray.from_arrays(
            [
                pa.array([sought.names[i] for i in item[begins]], pa.string()),
                pa.array(at[begins] - first[doc[begins]], pa.int32()),
                pa.array(length, pa.int32()),
            ],
            ["item", "start", "length"],
        )
        bounds = np.searchsorted(doc[begins], np.arange(batch.num_rows + 1))
        return pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), found)

    return compute


MATCH_TYPE = pa.list_(pa.struct([("item", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, length: int = 13, share: float = 0.05, keep: Sequence[str] | None = None
) -> DataFrame:
    """``docs`` with n_words, matches, n_hit and contaminated.

    A match is a run of at least ``length`` words of one benchmark text (the
    whole text where it is shorter) in a document's ``text``: its item, first
    word and length, as long as both texts agree.  Words are runs of letters,
    digits and non-ASCII characters, A-Z in lower case.  n_hit counts the words
    inside matches; a document is contaminated if these are at least ``share``
    of its words.  Null and empty texts have no words and match nothing, as
    does an empty benchmark.  Repeated rows are judged alike.  Input columns
    named like a new one are replaced; ``keep`` names those to return (all).
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    kept = [c for c in docs.columns if keep is None or c in keep]
    found = docs
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()
        sought = suffixes_of([r.item for r in rows], [r.text for r in rows], length)
        earlier = [f"_matches_{i}" for i in range(k)]
        held = [*kept, *earlier] if k == blocks - 1 else [*kept, "text", *earlier]
        found = texts.map_texts(found, matcher(sought), f"n_words long, _matches_{k} {MATCHES}", keep=held)
    parts = [f"_matches_{k}" for k in range(blocks)]
    found = found.withColumn("matches", F.flatten(F.array(*parts)) if blocks > 1 else F.col(parts[0])).drop(*parts)
    hit = F.expr(
        """aggregate(array_sort(transform(matches, m -> struct(m.start, m.start + m.length as stop))),
                     struct(0 as upto, 0L as n),
                     (a, m) -> struct(greatest(a.upto, m.stop) as upto,
                                      a.n + greatest(0, m.stop - greatest(a.upto, m.start)) as n)).n"""
    )
    return found.withColumn("n_hit", hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= share * F.col("n_words"))
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark texts, and which of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = mark_contaminated(docs, read_table(spark, tables_dir, "benchmark"), length=13, share=0.05, keep=["doc_id"])
    items = F.array_sort(F.array_distinct(F.col("matches.item")))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        F.col("matches"),
    )
