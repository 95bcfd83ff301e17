"""Toxicity of whole documents by a weighted grammar over clauses.

Five weighted transducers read the words of a clause: insults and threats pick
the offending word, and target, negation and reported speech weigh it by how it
is said.  They are composed into one, whose best path gives the clause's weight.
Insults are words and word stems learned from labelled texts, as is how much
each way of saying them counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.columns import hash_unit
from tabml.llm import texts
from tabml.sources.tables import read_table

#: Labelled documents that the lexicon is learned from, at most about.
SAMPLE_ROWS = 30_000
STEMS = (4, 5, 6, 7)
LETTERS = np.array([0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A or b >= 0x80 for b in range(256)])

BREAKS = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n\r()"])

#: Words of each kind; those with an apostrophe are read up to it.
KINDS = {
    "negation": "not no never isn aren wasn doesn nicht kein keine ne pas jamais nunca",
    "speech": "said says called wrote sagte nannte disait dit dijo llamó",
    "target": "you your they them du dich euch toi vous tú usted te",
    "threat": "kill hurt destroy punch töten umbringen tuer frapper matar golpear",
}
KIND = {word: kind for kind, words in KINDS.items() for word in words.split()}
#: What the way of saying does to the weight of an insult or threat, until labelled texts tell otherwise.
FACTORS = {"negation": 0.7, "speech": 0.8, "target": 1.2}
#: Labelled texts of one way of saying that count as much as the factor above.
FIRM = 50
#: Log likelihood ratio of a threat; without a target it counts as nothing.
THREATENED = 4.0
#: Words that a negation reaches.
REACH = 3


@dataclass(frozen=True)
class Transducer:
    """Arcs (state, symbol) -> [(next state, symbol put out, weight)], from state ``start`` to one of ``ends``.

    A symbol without an arc in some state can't be read there.
    """

    start: object
    ends: frozenset
    arcs: dict[tuple, list[tuple]]

    def then(self, other: Transducer) -> Transducer:
        """The transducer that passes what this one puts out on to ``other``."""
        start, arcs = (self.start, other.start), {}
        todo, seen = [start], {start}
        while todo:
            p, q = todo.pop()
            for (state, symbol), steps in self.arcs.items():
                if state == p:
                    made = [((p2, q2), out, a + b) for p2, between, a in steps for q2, out, b in other.arcs.get((q, between), [])]
                    if made:
                        arcs[(p, q), symbol] = made
                    new = {n for n, _, _ in made} - seen
                    seen |= new
                    todo += new
        return Transducer(start, frozenset(s for s in seen if s[0] in self.ends and s[1] in other.ends), arcs)

    def best(self, symbols: Sequence[str]) -> float:
        """The largest weight of a path that reads ``symbols``; minus infinity if none does."""
        held = {self.start: 0.0}
        for symbol in symbols:
            after: dict = {}
            for state, weight in held.items():
                for new, _, more in self.arcs.get((state, symbol), []):
                    after[new] = max(after.get(new, -math.inf), weight + more)
            held = after
        return max((w for state, w in held.items() if state in self.ends), default=-math.inf)


SYMBOLS = ("word", "negation", "speech", "target", "threat", "insult", "offence", "menace")


def picking(kind: str, picked: str) -> Transducer:
    """Puts out ``picked`` for a word of ``kind``, and everything else as it is."""
    return Transducer(0, frozenset([0]), {(0, x): [(0, picked if x == kind else x, 0.0)] for x in SYMBOLS})


def negation(weight: float) -> Transducer:
    """Adds ``weight`` to an offence or menace at most ``REACH`` words after a negation."""
    arcs = {}
    for left in range(REACH + 1):
        for x in SYMBOLS:
            reached = left > 0 and x in ("offence", "menace")
            arcs[left, x] = [(REACH if x == "negation" else max(0, left - 1), x, weight if reached else 0.0)]
    return Transducer(0, frozenset(range(REACH + 1)), arcs)


def speech(weight: float) -> Transducer:
    """Adds ``weight`` to an offence or menace after a word of reported speech."""
    arcs = {(said, x): [(said or x == "speech", x, weight if said and x in ("offence", "menace") else 0.0)]
            for said in (False, True) for x in SYMBOLS}
    return Transducer(False, frozenset([False, True]), arcs)


def target(weight: float) -> Transducer:
    """Adds ``weight`` if the clause has a target, before or after the offence; a menace needs one."""
    arcs = {(state, x): [(state, x, 0.0)] for state in ("open", "promised", "none", "seen") for x in SYMBOLS}
    arcs["open", "target"] = arcs["promised", "target"] = [("seen", "target", 0.0)]
    arcs["none", "target"] = []
    arcs["open", "offence"] = [("none", "offence", 0.0), ("promised", "offence", weight)]
    arcs["open", "menace"] = [("promised", "menace", weight)]
    arcs["seen", "offence"], arcs["seen", "menace"] = [("seen", "offence", weight)], [("seen", "menace", weight)]
    return Transducer("open", frozenset(["open", "none", "seen"]), arcs)


WAYS = {"negation": negation, "speech": speech, "target": target}


def grammar(factors: dict[str, float]) -> Transducer:
    """All five transducers as one."""
    picked = picking("insult", "offence").then(picking("threat", "menace"))
    for way, made in WAYS.items():
        picked = picked.then(made(math.log(factors[way])))
    return picked


@dataclass(frozen=True)
class Lexicon:
    """Hashes of insult words and stems (sorted), their log likelihood ratios, the log odds of any text and of one
    without an insult, and what each way of saying does to a weight."""

    hashes: np.ndarray
    weights: np.ndarray
    prior: float
    unmarked: float
    factors: dict[str, float]


def entries(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, word starts and ends, first word per text, and the hashes of each word and of its stems (0: too short)."""
    data, offsets = texts.flat(column)
    data = texts.LOWER[data]
    starts, ends, first = texts.word_spans(data, offsets, LETTERS)
    rows = [texts.word_hashes(data, starts, ends)]
    for size in STEMS:
        stem = texts.word_hashes(data, starts, np.minimum(starts + size, ends)) ^ np.uint64(size)
        rows.append(np.where(ends - starts >= size, stem, np.uint64(0)))
    return data, starts, ends, first, np.stack(rows), offsets


def present(column: pa.Array, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text and index of a ``sought`` hash in it."""
    _, starts, _, first, rows, _ = entries(column)
    if not len(starts) or not len(sought):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    k = np.minimum(np.searchsorted(sought, rows), len(sought) - 1)
    word = np.nonzero(sought[k] == rows)
    doc = np.searchsorted(first, word[1], side="right") - 1
    pairs = np.unique(doc * len(sought) + k[word])
    return pairs // len(sought), pairs % len(sought)


def learn(labelled: DataFrame) -> Lexicon:
    """Lexicon from rows with text and toxic (0 or 1), which must be a bounded sample.

    Equal texts count once.  Entries are chosen one by one: each is the word or
    stem that explains most toxic texts not yet explained, and hardly occurs in
    others.  So words that merely keep company with insults stay out.
    """
    rows = labelled.where("text is not null and toxic is not null").groupBy("text").agg(F.max("toxic").alias("toxic"))
    rows = rows.withColumn("row", F.xxhash64("text")).checkpoint()
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    prior = math.log((bad + 0.5) / (good + 0.5))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, "text"):
            toxic = batch.column("toxic").to_numpy() == 1
            _, starts, _, first, hashes, _ = entries(batch.column("text"))
            doc = np.searchsorted(first, np.arange(len(starts)), side="right") - 1
            mark = texts.mixed(hashes + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            once = np.unique(mark.ravel(), return_index=True)[1]
            once = once[hashes.ravel()[once] != 0]
            seen, own = np.unique(hashes.ravel()[once], return_inverse=True)
            of_toxic = np.bincount(own, toxic[doc[once % max(len(doc), 1)]], len(seen)).astype(np.int64)
            columns = [pa.array(seen.view(np.int64)), pa.array(of_toxic), pa.array(np.bincount(own, minlength=len(seen)) - of_toxic)]
            yield pa.RecordBatch.from_arrays(columns, ["entry", "toxic", "clean"])

    least = max(3, math.ceil(0.003 * bad))
    counts = rows.select("text", "toxic").mapInArrow(count, "entry long, toxic long, clean long").groupBy("entry")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    telling = counts.where((F.col("toxic") >= least) & (F.col("clean") <= 0.001 * good)).toPandas()
    if not len(telling) or not good:
        return Lexicon(np.zeros(0, np.uint64), np.zeros(0), prior, prior, FACTORS)
    occurs = dict(zip(telling["entry"].to_numpy(np.int64).view(np.uint64).tolist(), telling["clean"].tolist()))
    telling = np.sort(np.array(list(occurs), np.uint64))

    def list_present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, "text"):
            doc, k = present(batch.column("text"), telling)
            yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(doc)), pa.array(k)], ["row", "k"])

    pairs = rows.where("toxic = 1").select("text", "row").mapInArrow(list_present, "row long, k long").toPandas()
    holders = {k: set(g) for k, g in pairs.groupby("k")["row"]}
    sizes = {k: len(held) for k, held in holders.items()}
    chosen, open_ = [], set(pairs["row"])
    unseen = bad - len(open_)
    while holders:
        for k in [k for k, held in holders.items() if len(held) < least]:
            del holders[k]
        if not holders:
            break
        best = max(holders, key=lambda k: (len(holders[k]) - 3 * occurs[int(telling[k])], -k))
        gone = set(holders.pop(best))
        chosen.append((int(telling[best]), sizes[best]))
        open_ -= gone
        holders = {k: held - gone for k, held in holders.items()}
    chosen.sort()
    weights = [math.log((n + 0.5) / (bad + 1) / ((occurs[h] + 0.5) / (good + 1))) for h, n in chosen]
    unmarked = math.log((len(open_) + unseen + 0.5) / (good + 0.5))
    lexicon = Lexicon(np.array([h for h, _ in chosen], np.uint64), np.array(weights), prior, unmarked, FACTORS)
    return replace(lexicon, factors=learn_factors(rows, lexicon, bad, good))


def learn_factors(rows: DataFrame, lexicon: Lexicon, bad: int, good: int) -> dict[str, float]:
    """How much an insult tells when it is said in each way, against insults in general."""
    only = {way: picking("insult", "offence").then(made(1.0)) for way, made in WAYS.items()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, "text"):
            ways: list[set[str]] = [set() for _ in range(batch.num_rows)]
            for d, symbols, insults in clauses(batch.column("text"), lexicon):
                for i in np.flatnonzero(insults):
                    alone = tuple(x if x != "insult" or j == i else "word" for j, x in enumerate(symbols))
                    ways[d] |= {"any", *(way for way, t in only.items() if t.best(alone) > 0)}
            found = [(way, t) for own, t in zip(ways, batch.column("toxic").to_pylist()) for way in own]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.string()), pa.array([t for _, t in found], pa.int32())], ["way", "toxic"])

    seen = rows.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(count, "way string, toxic int")
    n = {(r.way, r.toxic): r["count"] for r in seen.groupBy("way", "toxic").count().collect()}

    def ratio(way: str) -> float:
        return math.log((n.get((way, 1), 0) + 0.5) / (bad + 1) / ((n.get((way, 0), 0) + 0.5) / (good + 1)))

    factors = {}
    for way, given in FACTORS.items():
        share = sum(n.get((way, t), 0) for t in (0, 1))
        share = share / (share + FIRM)
        learned = min(2.0, max(0.1, ratio(way) / max(ratio("any"), 0.1)))
        factors[way] = given ** (1 - share) * learned**share
    return factors


def clauses(column: pa.Array, lexicon: Lexicon) -> Iterator[tuple[int, tuple[str, ...], np.ndarray]]:
    """Text, kinds of its words and their weights as insults, for each clause with an insult or threat.

    Clauses end at punctuation and line ends.
    """
    threats, at = texts.flat(pa.array(KINDS["threat"].split()))
    sought = np.unique(np.concatenate([lexicon.hashes, texts.word_hashes(threats, at[:-1], at[1:])]))
    known = dict(zip(lexicon.hashes.tolist(), lexicon.weights.tolist()))
    weights = np.array([known.get(h, 0.0) for h in sought.tolist()])
    data, starts, ends, first, rows, _ = entries(column)
    if not len(starts):
        return
    k = np.minimum(np.searchsorted(sought, rows), len(sought) - 1)
    hit = sought[k] == rows
    insult = np.where(hit, weights[k], 0.0).max(0)
    clause = np.concatenate([[0], np.cumsum(BREAKS[data])])[starts]  # alike for the words of a clause
    raw, done = data.tobytes(), -1
    for i in np.flatnonzero(hit.any(0)).tolist():
        if i < done:
            continue
        d = int(np.searchsorted(first, i, side="right")) - 1
        a = max(int(first[d]), int(np.searchsorted(clause, clause[i])))
        done = min(int(first[d + 1]), int(np.searchsorted(clause, clause[i], side="right")))
        words = [raw[s:e].decode("utf-8", "replace") for s, e in zip(starts[a:done].tolist(), ends[a:done].tolist())]
        yield d, tuple("insult" if w else KIND.get(x, "word") for x, w in zip(words, insult[a:done])), insult[a:done]


def clause_weight(symbols: tuple[str, ...], insults: Sequence[float], rules: Transducer) -> float:
    """Weight of the heaviest insult or threat of a clause, or 0."""
    heaviest = 0.0
    for i, (symbol, weight) in enumerate(zip(symbols, insults)):
        if symbol in ("insult", "threat"):
            alone = [x if i == j or x not in ("insult", "threat") else "word" for j, x in enumerate(symbols)]
            heaviest = max(heaviest, (weight or THREATENED) * math.exp(rules.best(alone)))
    return heaviest


def score_toxicity(docs: DataFrame, lexicon: Lexicon, keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with score: the probability that each whole ``text`` is toxic, from its heaviest clause.

    Null and empty texts score like any text without insults or threats.  An
    input column ``score`` is replaced.
    """
    rules = grammar(lexicon.factors)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        heaviest = np.zeros(batch.num_rows)
        for d, symbols, insults in clauses(batch.column("text"), lexicon):
            heaviest[d] = max(heaviest[d], clause_weight(symbols, insults.tolist(), rules))
        logit = np.where(heaviest > 0, lexicon.prior + heaviest, lexicon.unmarked)
        return [pa.array(1 / (1 + np.exp(-logit)))]

    return texts.map_texts(docs, compute, "score double", keep)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """Texts with their toxic label, at most about ``rows`` of the labels, chosen by a hash of doc_id."""
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, rows / max(1, known.count()))
    chosen = known.where(hash_unit("toxicity", "doc_id") < share) if share < 1 else known
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned from three quarters of the labelled documents."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scored = score_toxicity(docs, learn(labelled_sample(docs, labels)), keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
