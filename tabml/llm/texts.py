"""Vectorised work on Arrow text columns inside Spark tasks.

Texts are handled in slices of a few megabytes, so a task's memory does not
grow with its partition; a single longer text makes a slice of its own.  Null
texts count as empty.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 2 << 20

_RANDOM = np.random.default_rng(20240229)
_BYTE_CODES = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_powers: dict[str, np.ndarray] = {}

#: Bytes of words that end at white space, and of words of ASCII letters, digits and everything beyond ASCII.
NOT_SPACE = np.array([not (b == 0x20 or 0x09 <= b <= 0x0D) for b in range(256)])
WORD_BYTES = np.array([0x30 <= b <= 0x39 or 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A or b >= 0x80 for b in range(256)])
#: Each byte with A-Z in lower case.
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], dtype=np.uint8)


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each hold about ``size`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths.astype(np.int64)) // size
        cuts = np.flatnonzero(np.diff(part)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(a, b - a)
    give_back()


def give_back() -> None:
    """Return freed memory to the machine: the Python process stays for later tasks, also while others need the room."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (one entry more than texts)."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of each word, and the index of the first word of each text (one entry more than texts)."""
    inside = word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] |= inside[edges]
    last[edges - 1] |= inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def joined_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' words with one space between them: bytes, start and end of each word, first word of each text."""
    starts, ends, first = word_spans(data, offsets, NOT_SPACE)
    kept = NOT_SPACE[data]
    later = np.ones(len(starts), bool)
    later[first[first < len(starts)]] = False
    gaps = starts[later] - 1
    data = data.copy()
    data[gaps] = 0x20
    kept[gaps] = True
    place = np.concatenate([[0], np.cumsum(kept)])
    return data[kept], place[starts], place[ends], first


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each value."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number, and of its inverse modulo 2**64."""
    if "up" not in _powers or len(_powers["up"]) < n:
        room = max(n, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(room, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"][:n], _powers["down"][:n]


def span_sums(codes: np.ndarray) -> np.ndarray:
    """Running sums of which ``(sums[end] - sums[start]) * down[start]`` is alike wherever the same codes lie."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * powers(len(codes))[0], out=sums[1:])
    return sums


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``codes[start:end]`` for each span, alike wherever the same codes lie."""
    sums, down = span_sums(codes), powers(len(codes) + 1)[1]
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return span_hashes(_BYTE_CODES[data], starts, ends)


def unused(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores as no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_texts(
    docs: DataFrame,
    compute: Callable[[pa.RecordBatch], Sequence[pa.Array]],
    added: str,
    keep: Sequence[str] | None = None,
    text: str = "text",
    also: Sequence[str] = (),
    size: int = SLICE_BYTES,
) -> DataFrame:
    """``docs`` with the columns ``added`` (DDL) that ``compute`` makes for each slice of rows, without a shuffle.

    ``keep`` names the input columns to return (default: all); ``compute`` sees
    these, ``text`` and those in ``also``, for about ``size`` bytes of text at a time.  An input column whose name is also in
    ``added`` gives way to the new one.
    """
    fields = T.StructType.fromDDL(added)
    taken = {f.name.lower() for f in fields}
    kept = [f for f in docs.schema if f.name.lower() not in taken and (keep is None or f.name in keep) and f.name not in also]
    names = [f.name for f in kept]
    source = docs.select(*dict.fromkeys([*names, text, *also]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, size):
            made = compute(batch)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *made], names=[*names, *fields.names])

    return source.mapInArrow(run, T.StructType([*kept, *fields.fields]))
