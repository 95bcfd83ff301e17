"""Vectors in shards, met by blocks of questions.

Every vector lives in one shard, and a task holds one shard at a time.  The
questions, a small part of the table, are sent to every shard and pass it in
blocks, so neither side is ever held whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors of a shard, at least and at most about.
LEAST_ROWS, MOST_ROWS = 4096, 500_000


def finite(embedding: str = "embedding") -> Column:
    """True where a vector has components and none is null, NaN or infinite."""
    fine = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(fine & (F.size(embedding) > 0), F.lit(False))


def packed(rows: DataFrame) -> DataFrame:
    """``rows`` with the array column ``embedding`` as its length, ``size``, and its doubles as bytes, ``vector``."""
    rows = rows.withColumn("embedding", F.col("embedding").cast("array<double>"))
    others = [f for f in rows.schema if f.name != "embedding"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            sizes = pc.list_value_length(column).to_numpy().astype(np.int32)
            ends = np.concatenate([[0], np.cumsum(sizes * 8)]).astype(np.int32)
            data = np.ascontiguousarray(column.flatten().to_numpy())
            vectors = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(data)])
            kept = [batch.column(f.name) for f in others]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sizes), vectors], [*(f.name for f in others), "size", "vector"])

    ddl = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), "size int, vector binary"])
    return rows.mapInArrow(pack, ddl)


def matrix(column: pa.Array) -> np.ndarray:
    """The doubles of packed vectors of one length, a row each."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def shard_count(n: int) -> int:
    """Shards for ``n`` vectors: both their size and their number grow with the table, up to ``MOST_ROWS`` each."""
    return max(1, math.ceil(n / min(MOST_ROWS, max(LEAST_ROWS, 50 * math.isqrt(n)))))


def meet(residents: DataFrame, questions: DataFrame, shards: int) -> DataFrame:
    """Both tables in shards of (size, shard), each shard's residents before the questions.

    ``residents`` have a column ``shard`` and come by their column ``id``;
    ``questions`` go to all shards.  Columns that one side lacks are null there.
    """
    asked = questions.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    both = residents.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True)), allowMissingColumns=True)
    return both.repartition(4 * shards, "size", "shard").sortWithinPartitions("size", "shard", "asks", "id")


def met(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch | None, pa.RecordBatch]]:
    """A shard's residents with the first block of questions, then None with each further one."""
    now, held, fresh = None, [], False
    for batch in batches:
        keys = [batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("size", "shard", "asks")]
        cuts = (np.flatnonzero(np.any([np.diff(k) != 0 for k in keys], axis=0)) + 1).tolist()
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            if a == b:
                continue
            key = (keys[0][a], keys[1][a])
            if key != now:
                now, held, fresh = key, [], True
            if not keys[2][a]:
                held.append(batch.slice(a, b - a))
            elif held:
                yield pa.Table.from_batches(held).combine_chunks().to_batches()[0] if fresh else None, batch.slice(a, b - a)
                if fresh:
                    held, fresh = [True], False
