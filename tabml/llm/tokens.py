"""Token ids and counts of whole texts for byte-level BPE tokenizer files.

The tokenizer library splits a text into pieces (words with a leading space,
numbers, punctuation, white space) and encodes each alone.  Here the pieces of
a slice of texts are found with array operations, and only pieces not seen
before go through the library, so each task encodes a distinct piece once.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Sequence
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm import texts
from tabml.sources.tables import read_table

SPACE, LETTER, NUMBER, OTHER = range(4)
#: Distinct pieces a task remembers; beyond it, it starts afresh.
KNOWN_PIECES = 300_000
#: White space by the Unicode property.
WHITE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(maxsize=1)
def kinds() -> np.ndarray:
    """Letter, number, white space or other, by code point."""
    by_category = {"L": LETTER, "N": NUMBER}
    table = np.array([by_category.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], dtype=np.uint8)
    table[WHITE] = SPACE
    return table


def piece_starts(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where pieces start; ``first`` marks the code points that begin a text (or follow a special token)."""
    kind = kinds()[codes]
    joined = ~first
    joined[1:] &= kind[1:] == kind[:-1]
    spaced = np.zeros(len(codes), bool)
    spaced[1:] = (codes[:-1] == 0x20) & ~first[1:] & (kind[1:] != SPACE)
    before_word = np.zeros(len(codes), bool)
    before_word[:-1] = (kind[1:] != SPACE) & ~first[1:]
    starts = np.where(kind == SPACE, ~joined | before_word, ~joined & ~spaced)
    # An apostrophe that begins a piece takes s, t, m, d, re, ve or ll with it.
    marks = np.flatnonzero((codes == 0x27) & starts)
    if len(marks):
        padded, opens = np.append(codes, [0, 0]), np.append(first, [True, True])
        one, two = padded[marks + 1], padded[marks + 2]
        size = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, 0)
        for a, b in ("re", "ve", "ll"):
            size[(one == ord(a)) & (two == ord(b)) & ~opens[marks + 2]] = 2
        size[opens[marks + 1]] = 0
        marks, size = marks[size > 0], size[size > 0]
        starts[marks + 1] = False
        after = marks + 1 + size
        starts[after[after < len(codes)]] = True
    return starts


class Encoder:
    """Ids of texts as the tokenizer file ``path`` gives them, without special tokens around the text."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.forget()

    def forget(self) -> None:
        self.rows: dict[int, int] = {}
        self.pool = np.zeros(1 << 16, np.uint32)
        self.at, self.sizes = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        self.used = 0

    def learn(self, hashes: list[int], pieces: list[str]) -> None:
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        n, more = len(self.rows), int(sizes.sum())
        while n + len(sizes) > len(self.at):
            self.at, self.sizes = np.tile(self.at, 2), np.tile(self.sizes, 2)
        while self.used + more > len(self.pool):
            self.pool = np.tile(self.pool, 2)
        self.pool[self.used : self.used + more] = np.fromiter((i for ids in encoded for i in ids), np.uint32, more)
        self.at[n : n + len(sizes)] = self.used + np.cumsum(sizes) - sizes
        self.sizes[n : n + len(sizes)] = sizes
        self.used += more
        self.rows.update(zip(hashes, range(n, n + len(hashes))))

    def pieces(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Row of each piece in the pool, its first code point in its text, and per text the first piece and code point."""
        data, offsets = texts.flat(column)
        joined = data.tobytes().decode("utf-8", "replace")
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        bounds = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        first = np.zeros(len(codes), bool)
        first[bounds[bounds < len(codes)]] = True
        inside = []
        for token in self.special:
            k = joined.find(token)
            while k >= 0:
                if not first[k + 1 : k + len(token)].any():  # else it spans two texts
                    first[[i for i in (k, k + len(token)) if i < len(codes)]] = True
                    inside.append((k, k + len(token)))
                k = joined.find(token, k + 1)
        marked = piece_starts(codes, first)
        for a, b in inside:
            marked[a + 1 : b] = False
        starts = np.flatnonzero(marked)
        ends = np.append(starts[1:], len(codes))[: len(starts)]
        hashes = texts.span_hashes(texts.mixed(codes.astype(np.uint64) + np.uint64(1)), starts, ends)
        import pandas as pd

        which, distinct = pd.factorize(hashes)
        listed = distinct.tolist()
        if len(self.rows) > KNOWN_PIECES:
            self.forget()
        if new := [i for i, h in enumerate(listed) if h not in self.rows]:
            seen_at = np.zeros(len(distinct), np.int64)
            seen_at[which[::-1]] = np.arange(len(which))[::-1]
            spans = zip(starts[seen_at[new]].tolist(), ends[seen_at[new]].tolist())
            self.learn([listed[i] for i in new], [joined[a:b] for a, b in spans])
        rows = np.fromiter(map(self.rows.__getitem__, listed), np.int64, len(listed))
        first_piece = np.searchsorted(starts, bounds)
        return rows[which] if len(which) else np.zeros(0, np.int64), starts, first_piece, bounds

    def ids(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text starts among them."""
        rows, _, first, _ = self.pieces(column)
        sizes = self.sizes[rows]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        total = int(ends[-1])
        return self.pool[np.arange(total) + np.repeat(self.at[rows] - ends[:-1], sizes)], ends[first]

    def piece_prefixes(self, piece: str) -> list[int]:
        """Token count of every prefix of one piece, by code point, the empty one first.

        The encoding of a prefix is that of a shorter prefix and one more
        token: the one whose neighbour it does not merge with.  So one walk
        over the piece fills the table, however long the piece is.
        """
        if piece in ("'re", "'ve", "'ll"):  # an unfinished contraction is two pieces
            return [self.count(piece[:k]) for k in range(len(piece) + 1)]
        model, symbols = self.tokenizer.model, [_SYMBOLS[b] for b in piece.encode()]
        counts, last = [0], [""]
        for i in range(1, len(symbols) + 1):
            for size in range(min(self.longest, i), 0, -1):
                token, before = "".join(symbols[i - size : i]), last[i - size]
                if self.tokenizer.token_to_id(token) is None:
                    continue
                if [t.value for t in model.tokenize(before + token)] == ([before, token] if before else [token]):
                    counts.append(counts[i - size] + 1)
                    last.append(token)
                    break
        ends = np.cumsum([0, *(len(c.encode()) for c in piece)])
        return [counts[e] for e in ends]

    def count(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.tokenizer.get_vocab(with_added_tokens=False)))

    def prefixes(self, text: str) -> np.ndarray:
        """Exact token count of every prefix of ``text``, by code point, the empty one first."""
        rows, starts, _, _ = self.pieces(pa.array([text]))
        done = np.concatenate([[0], np.cumsum(self.sizes[rows])])
        counts = np.zeros(len(text) + 1, np.int64)
        spans = list(zip(starts.tolist(), [*starts[1:].tolist(), len(text)]))
        for k, (a, b) in enumerate(spans):
            if text[a:b] in self.special:  # unfinished, it is ordinary text behind the piece before it
                k0, a0 = max(k - 1, 0), spans[max(k - 1, 0)][0]
                counts[a : b + 1] = [done[k0] + self.count(text[a0:i]) for i in range(a, b + 1)]
            else:
                counts[a : b + 1] = done[k] + np.array(self.piece_prefixes(text[a:b]))
        # White space at the end of a prefix is one piece, though its last character may lead a word later on.
        white = np.append(kinds()[np.frombuffer(text.encode("utf-32-le"), np.uint32)] == SPACE, False)
        edges = np.flatnonzero(np.diff(white.astype(np.int8), prepend=0))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if b - a > 1:
                counts[a : b + 1] = done[np.searchsorted(starts, a)] + np.array(self.piece_prefixes(text[a:b]))
        return counts

    def fitting(self, text: str, starts: np.ndarray, done: np.ndarray, limit: int) -> int:
        """Code points of the longest prefix of ``text`` with at most ``limit`` tokens.

        ``starts`` are its pieces, ``done`` the tokens before each and in all.
        The table of prefixes is needed only around the piece that exceeds the
        limit: for its whole run of white space, since a prefix that ends in one
        may have fewer tokens, and for special tokens with the piece before them.
        """
        ends = np.append(starts[1:], len(text))
        white = lambda i: kinds()[ord(text[i])] == SPACE
        special = lambda k: text[starts[k] : ends[k]] in self.special
        a = int(np.searchsorted(done, limit, side="right")) - 1
        b = a + 1
        while a and (special(a) or white(starts[a] - 1)):
            a -= 1
        while b < len(starts) and (special(b) or white(starts[b]) and white(starts[b] - 1)):
            b += 1
        counts = done[a] + self.prefixes(text[starts[a] : ends[b - 1]])
        return int(starts[a] + np.flatnonzero(counts <= limit)[-1])


def _symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


_SYMBOLS = _symbols()


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder of this Python process."""
    return Encoder(path)


def count_tokens(
    docs: DataFrame, path: str, limit: int = 512, keep: Sequence[str] | None = None
) -> DataFrame:
    """``docs`` with n_bytes, n_tokens and n_fitting of each whole ``text``.

    The running token count over the pieces of a text is exact at each piece's
    end, and a table of prefixes continues it where the limit falls.  From them
    come n_tokens and n_fitting, the code points of the longest prefix with at
    most ``limit`` tokens, without encoding the text again.  ``path`` is a
    byte-level BPE file of the tokenizers library that every worker can read;
    special tokens written in a text count as one token.  Null texts count as
    empty: 0 bytes, 0 tokens.  Input columns named like a new one are replaced.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        column, known = batch.column("text"), encoder(path)
        rows, starts, first, bounds = known.pieces(column)
        done = np.concatenate([[0], np.cumsum(known.sizes[rows])])
        total = done[first[1:]] - done[first[:-1]]
        fitting = np.diff(bounds)
        for i in np.flatnonzero(total > limit).tolist():
            a, b = first[i], first[i + 1]
            fitting[i] = known.fitting(column[i].as_py(), starts[a:b] - bounds[i], done[a : b + 1] - done[a], limit)
        _, offsets = texts.flat(column)
        return [pa.array(x, pa.int64()) for x in (np.diff(offsets), total, fitting)]

    return texts.map_texts(docs, compute, "n_bytes long, n_tokens long, n_fitting long", keep)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, and whether it exceeds a context of 512 tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), limit=512, keep=["doc_id"])
    over = F.col("n_tokens") > 512
    return counted.select("doc_id", "n_bytes", "n_tokens", over.alias("over_limit"), "n_fitting")
