"""Languages of whole documents, which may mix several.

Letter trigrams give each word a likelihood under each learned language.
Expectation-maximisation over the words estimates the share of each language
in a document, and a penalty on every further language selects the set.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.llm import texts
from tabml.sources.tables import read_table

BUCKETS = 1 << 16
#: Labelled documents that the trigram counts are learned from, at most about.
SAMPLE_ROWS = 20_000
ROUNDS = 8
LETTERS = np.array([0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A or b >= 0x80 for b in range(256)])


def trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of each letter with its neighbours in the word, where words start among them, and first word per text."""
    data, offsets = texts.flat(column)
    data = texts.LOWER[data]
    starts, ends, first = texts.word_spans(data, offsets, LETTERS)
    before, after = np.roll(data, 1), np.roll(data, -1)
    before[starts] = 0x20
    after[ends - 1] = 0x20
    code = before.astype(np.uint32) << 16 | data.astype(np.uint32) << 8 | after
    buckets = (code * np.uint32(0x9E3779B1)) >> np.uint32(16)
    inside = LETTERS[data]
    return buckets[inside], (np.cumsum(inside) - 1)[starts], first


def learn(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages, and the log likelihood of each trigram bucket under each.

    ``labelled`` has text and lang; rows without either are left out.  At most
    about ``sample_rows`` of them are used, chosen by a hash of the text.
    """
    rows = labelled.where("lang is not null and text is not null")
    n = rows.count()
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * min(1.0, sample_rows / max(n, 1)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, "text"):
            langs = batch.column("lang")
            for lang in langs.unique().to_pylist():
                buckets, _, _ = trigrams(batch.column("text").filter(pa.compute.equal(langs, lang)))
                counts = np.bincount(buckets, minlength=BUCKETS)
                seen = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(counts[seen])],
                    ["lang", "bucket", "n"],
                )

    counted = chosen.select("text", "lang").mapInArrow(count, "lang string, bucket int, n long")
    totals = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(totals["lang"].unique())
    table = np.full((BUCKETS, len(langs)), 0.5)
    for k, lang in enumerate(langs):
        own = totals[totals["lang"] == lang]
        table[own["bucket"].to_numpy(), k] += own["n"].to_numpy()
    return langs, np.log(table / table.sum(0)).astype(np.float32)


def mixtures(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The share of each language in each text with words; languages outside the selected set have none.

    ``words`` holds the likelihood of each word under each language, scaled to
    at most 1; ``first`` the first word of each text.
    """
    n = np.diff(np.append(first, len(words)))
    doc = np.repeat(np.arange(len(first)), n)

    def fit(share: np.ndarray) -> np.ndarray:
        for _ in range(ROUNDS):
            weight = words * share[doc]
            weight /= weight.sum(1, keepdims=True)
            share = np.add.reduceat(weight, first) / n[:, None]
        return share

    share = fit(np.full((len(first), words.shape[1]), 1 / words.shape[1], np.float32))
    order = np.argsort(-share, axis=1, kind="stable")
    best, size = np.full(len(first), -np.inf), np.ones(len(first), np.int64)
    mixed, total = np.zeros(len(words)), np.zeros(len(first))
    for k in range(words.shape[1]):  # the most frequent language, then the two most frequent, and so on
        lang = order[:, k]
        part = share[np.arange(len(first)), lang]
        mixed += words[np.arange(len(words)), lang[doc]] * part[doc]
        total += part
        fitness = np.add.reduceat(np.log(np.maximum(mixed / total[doc], 1e-30)), first) - k * np.log(n + 1)
        better = fitness > best
        best, size = np.where(better, fitness, best), np.where(better, k + 1, size)
    chosen = np.zeros_like(share)
    np.put_along_axis(chosen, order, (np.arange(words.shape[1]) < size[:, None]).astype(np.float32), axis=1)
    return fit(np.maximum(share, 1e-6) * chosen)


def identify(docs: DataFrame, langs: list[str], table: np.ndarray, keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with lang_pred, the main language of each whole ``text``, score, its share of the words, and lang_shares.

    lang_shares maps each language that the text is written in to its share, the largest first.
    A null text and one without letters get ``und`` and score 0, as does every
    text if no language was learned.  Input columns named like a new one are
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        column, table = batch.column("text"), shared.value
        shares = np.zeros((len(column), len(langs)))
        buckets, starts, first = trigrams(column)
        some = np.flatnonzero(np.diff(first))
        if len(some) and langs:
            words = np.add.reduceat(table[buckets], starts)
            words = np.exp(np.maximum(words - words.max(1, keepdims=True), -30))
            shares[some] = mixtures(words, first[some])
        # Words of other scripts' signs alone have bytes like letters.
        data, offsets = texts.flat(column)
        plain = np.concatenate([[0], np.cumsum(LETTERS[data] & (data < 0x80))])[offsets]
        for i in np.flatnonzero((np.diff(plain) == 0) & shares.any(1)):
            if not any(c.isalpha() for c in column[i].as_py()):
                shares[i] = 0
        shares = np.minimum(shares, 1.0)
        order, known = np.argsort(-shares, axis=1, kind="stable"), shares.any(1)
        ranked = np.take_along_axis(shares, order, axis=1)
        pred = np.where(known, order[:, 0], len(langs)) if langs else np.zeros(len(column), np.int64)
        names, held = pa.array([*langs, "und"], pa.string()), ranked > 0
        ends = np.concatenate([[0], np.cumsum(held.sum(1))]).astype(np.int32)
        mix = pa.MapArray.from_arrays(pa.array(ends), names.take(pa.array(order[held])), pa.array(ranked[held]))
        return [names.take(pa.array(pred)), pa.array(shares.max(1, initial=0)), mix]

    return texts.map_texts(docs, compute, "lang_pred string, score double, lang_shares map<string, double>", keep)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of each document, learned from four fifths of the labelled documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    langs, table = learn(docs.where(~held_out))
    found = identify(docs, langs, table, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_shares")
