"""Pack token sequences of fixed length with little padding."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabml.llm import texts
from tabml.llm.tokens import encoder, tokenizer_file
from tabml.sources.tables import read_table

#: Pieces packed together; the padding of a group grows only with the root of its size.
GROUP_PIECES = 8_192
#: Text that a task tokenizes at a time; finding its tokens takes many times as much memory.
TOKENIZED_BYTES = 1 << 19
PIECES = "array<struct<start:long,length:long,ids:binary>>"


def cut_tokens(
    docs: DataFrame, path: str, length: int = 1024, end_id: int = 0, keep: Sequence[str] | None = None
) -> DataFrame:
    """One row per piece of at most ``length`` token ids of each document.

    A document's ids are those of its whole ``text`` by the tokenizer file
    ``path``, then ``end_id``; a null text counts as empty, so it has that id
    only.  New columns: doc_tokens, start (ids before the piece), length, and
    ids (unsigned 32-bit, little-endian).
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        ids, at = encoder(path).ids(batch.column("text"))
        sizes = np.diff(at)
        whole = np.insert(ids, at[1:], end_id).astype("<u4")
        at = at + np.arange(len(at))
        n = sizes // length + 1
        doc = np.repeat(np.arange(len(n)), n)
        start = (np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)) * length
        size = np.minimum(length, sizes[doc] + 1 - start)
        begins = np.append(at[doc] + start, len(whole)).astype(np.int32) * 4
        data = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(begins), pa.py_buffer(whole)])
        pieces = pa.StructArray.from_arrays([pa.array(start), pa.array(size), data], ["start", "length", "ids"])
        bounds = np.concatenate([[0], np.cumsum(n)]).astype(np.int32)
        return [pa.array(sizes + 1, pa.int64()), pa.ListArray.from_arrays(pa.array(bounds), pieces)]

    rows = texts.map_texts(docs, compute, f"doc_tokens long, pieces {PIECES}", keep, size=TOKENIZED_BYTES)
    return rows.select(*(c for c in rows.columns if c not in ("pieces", "start", "length", "ids")), F.inline("pieces"))


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: by falling size, each goes to the first bin with room.

    The bins are leaves of a tournament tree that holds the largest room below
    each node, so the first bin with room is found in logarithmic time.
    """
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def pack(pieces: DataFrame, groups: int, by: Sequence[str], capacity: int = 1024) -> DataFrame:
    """``pieces`` with sequence_id and offset: where each lies in sequences of at most ``capacity`` tokens.

    The pieces, of ``length`` 1 to ``capacity``, are dealt to ``groups`` groups
    by a hash of the columns ``by``, and each group is packed on its own; a
    group that is much larger than others is packed in parts, so memory stays
    bounded.  Sequences have no gaps.  Other columns are carried along.
    """
    fields = [f for f in pieces.schema if f.name not in ("sequence_id", "offset", "_group")]
    schema = T.StructType([*fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    names = [f.name for f in fields]

    def run(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, held = key[0].as_py() << 32, []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal used, held
            bins, offsets = first_fit_decreasing(np.concatenate([b.column("length").to_numpy() for b in held]), capacity)
            at, parts, first, held = 0, held, used, []
            used += int(bins.max()) + 1
            for part in parts:
                places = [pa.array(x[at : at + part.num_rows]) for x in (first + bins, offsets)]
                at += part.num_rows
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), *places], [*names, "sequence_id", "offset"])

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= 2 * GROUP_PIECES:
                yield from packed()
        if held:
            yield from packed()

    group = F.pmod(F.xxhash64(*by), F.lit(groups)).alias("_group")
    return pieces.select(*names, group).groupBy("_group").applyInArrow(run, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    pieces = cut_tokens(docs, tokenizer_file("byte_bpe_50k.json"), length=1024, keep=["doc_id"])
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    placed = pack(pieces, math.ceil((docs.count() + 1) / GROUP_PIECES), by=["doc_id", "start"], capacity=1024)
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
