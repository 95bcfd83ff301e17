"""Remove lines that repeat an earlier line, exactly or but for one word.

The deletion neighbourhood of a line is the line without each of its words in
turn.  Two lines are at most one word apart (replaced, added or left out) just
if they share such a variant with the word missing at the same place, where a
line also stands for itself with a word missing at any place.  So equal keys
of variant and place find all pairs without comparing any.  Variants are only
made for lines that share one half with another line, as all such pairs do.
Every other line, however short, has one key for all its words.  A line goes
only after its words were compared with those of the earliest line of its key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.llm import texts
from tabml.llm.substrings import estimated, merged, sketched, spread_told
from tabml.session import ensure_checkpoint_dir
from tabml.sources.tables import read_table

_PLACE = np.uint64(0xA0761D6478BD642F)


def words_of_lines(column: pa.Array, least: int) -> tuple[np.ndarray, ...]:
    """Lines with ``least`` words or more: byte span, text, number, first word and end; and the running sums of word hashes."""
    data, offsets = texts.flat(column)
    starts, ends, _ = texts.word_spans(data, offsets, texts.NOT_SPACE)
    opens = np.zeros(len(data) + 1, bool)
    opens[offsets[:-1]] = True
    opens[np.flatnonzero(data == 0x0A) + 1] = True
    begins = np.flatnonzero(opens[: len(data)])  # a text's end is the next one's begin
    a = np.searchsorted(starts, begins)
    b = np.append(a[1:], len(starts))
    doc = np.searchsorted(offsets, begins, side="right") - 1
    breaks = np.concatenate([[0], np.cumsum(data == 0x0A)])
    number = breaks[begins] - breaks[offsets[doc]]
    long = b - a >= least
    a, b = a[long], b[long]
    return (starts[a], ends[b - 1]), doc[long], number[long], a, b, texts.span_sums(texts.word_hashes(data, starts, ends))


def one_apart(x: bytes, y: bytes, least: int) -> bool:
    """Whether two lines have the same words, or ``least`` or more each and one replaced, added or left out."""
    x, y = sorted((x.split(), y.split()), key=len)
    if x == y:
        return True
    if len(x) < least or len(y) - len(x) > 1:
        return False
    i = next((i for i, (v, w) in enumerate(zip(x, y)) if v != w), len(x))
    return x[i + (len(x) == len(y)) :] == y[i + 1 :]


def whole_and_halves(a: np.ndarray, b: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each line, and in four columns those of its first and last words, half of them, rounded either way."""
    down = texts.powers(len(sums))[1]
    span = lambda x, y, kind: texts.mixed((sums[y] - sums[x]) * down[x] + ((y - x) * 4 + kind).astype(np.uint64))
    n = b - a
    halves = [span(*ends, kind) for h in (n // 2, (n - 1) // 2) for *ends, kind in ((a, a + h, 1), (b - h, b, 2))]
    return span(a, b, 0), np.stack(halves, axis=1)


def variants(a: np.ndarray, b: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the line and key of each variant of the lines from word ``a`` to ``b``."""
    down, n = texts.powers(len(sums) + 1)[1], b - a
    line = np.repeat(np.arange(len(a)), n)
    place = np.arange(len(line)) - np.repeat(np.cumsum(n) - n, n)
    p, x, y = a[line] + place, a[line], b[line]
    without = (sums[p] - sums[x]) * down[x] + (sums[y] - sums[p + 1]) * down[x + 1] + (n[line] - 1).astype(np.uint64)
    own = np.repeat(np.arange(len(a)), n + 1)
    gap = np.arange(len(own)) - np.repeat(np.cumsum(n + 1) - n - 1, n + 1)
    whole = ((sums[b] - sums[a]) * down[a] + n.astype(np.uint64))[own]
    key = texts.mixed(texts.mixed(np.concatenate([without, whole])) + np.concatenate([place, gap]).astype(np.uint64) * _PLACE)
    return np.concatenate([line, own]), key


def halves_shared(docs: DataFrame, least: int) -> np.ndarray:
    """Sketch of the half lines that occur in different lines."""

    def halves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, "text"):
            *_, a, b, sums = words_of_lines(batch.column("text"), least)
            whole, half = whole_and_halves(a, b, sums)
            pairs = np.unique(np.stack([half.ravel(), np.repeat(whole, 4)]), axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["half", "line"])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from sketched([batch.column("half").to_numpy().view(np.uint64)], repeated=True)

    shared = docs.select("text").mapInArrow(halves, "half long, line long").groupBy("half")
    shared = shared.agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a <> b").select("half")
    return merged(shared.mapInArrow(sketch, "block int, counters binary"))


def line_hashes(content: np.ndarray, number: np.ndarray) -> np.ndarray:
    """A hash for each line of the texts with the hashes ``content``."""
    return texts.mixed(content.astype(np.int64).view(np.uint64) + number.astype(np.uint64) * _PLACE)


def lines_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows (of, line, words) with the bytes of at least the lines ``wanted`` (of: hash of the text, line: number)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from sketched([line_hashes(*(c.to_numpy() for c in batch.columns))], repeated=True)

    shared = docs.sparkSession.sparkContext.broadcast(merged(wanted.mapInArrow(sketch, "block int, counters binary")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, "text"):
            batch = batch.filter(pc.is_valid(batch.column("text")))
            data, offsets = texts.flat(batch.column("text"))
            breaks = np.flatnonzero(data == 0x0A)
            # A text's end is a line's end too; it comes before a break at the start of the next text.
            ends, after = np.concatenate([offsets[1:], breaks]), np.repeat([0, 1], [len(offsets) - 1, len(breaks)])
            by = np.lexsort((after, ends))
            ends = ends[by]
            begins = np.concatenate([[0], (ends + after[by])[:-1]])
            doc = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(breaks, offsets)) + 1)
            number = np.arange(len(doc)) - np.searchsorted(doc, doc)
            content = batch.column("content").to_numpy()[doc]
            hashes = line_hashes(content, number)
            found = np.flatnonzero(estimated(shared.value, hashes))
            lines = np.stack([content[found], number[found]])
            found = found[np.unique(lines, axis=1, return_index=True)[1]]  # copies of a text have the same lines
            words = [data[a:b].tobytes() for a, b in zip(begins[found].tolist(), ends[found].tolist())]
            columns = [pa.array(content[found]), pa.array(number[found], pa.int32()), pa.array(words, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["of", "line", "words"])

    return docs.select("content", "text").mapInArrow(read, "of long, line int, words binary").dropDuplicates(["of", "line"])


def repeated_lines(docs: DataFrame, least: int) -> DataFrame:
    """Rows (doc_id, content, start, words): lines of ``docs`` (doc_id, content, text) whose keys also occur earlier.

    ``words`` are those of the earliest line of the key, still to be compared; null if they were compared already.
    """
    shared = docs.sparkSession.sparkContext.broadcast(halves_shared(docs, least))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, "text"):
            spans, doc, number, a, b, sums = words_of_lines(batch.column("text"), 1)
            if not len(doc):
                continue
            whole, half = whole_and_halves(a, b, sums)
            likely = estimated(shared.value, half.ravel()).reshape(half.shape).any(1) & (b - a >= least)
            near, alone = np.flatnonzero(likely), np.flatnonzero(~likely)
            line, key = variants(a[near], b[near], sums)  # equal lines share these too
            line, key = np.concatenate([alone, near[line]]), np.concatenate([whole[alone], key])
            ids = batch.column("doc_id")
            order = pc.rank(ids, null_placement="at_start", tiebreaker="dense").to_numpy().astype(np.int64)[doc]
            # Of equal keys in this slice only the earliest goes on; the others' lines are repeats already.
            by = np.lexsort((number[line], order[line], key))
            new = np.ones(len(by), bool)
            new[1:] = np.diff(key[by]) != 0
            head = line[by[np.flatnonzero(new)[np.cumsum(new) - 1]]]
            own = line[by]
            later = (order[own] != order[head]) | (number[own] != number[head])
            told, at = np.unique(own[later], return_index=True)
            raw = texts.flat(batch.column("text"))[0].tobytes()
            words = lambda chosen: (raw[x:y] for x, y in zip(*(edge[chosen].tolist() for edge in spans)))
            same = np.fromiter((one_apart(x, y, least) for x, y in zip(words(told), words(head[later][at]))), bool, len(told))
            sent = np.sort(by[new | later & np.isin(own, told[~same])])
            told = told[same]
            row = np.concatenate([line[sent], told])
            take = pa.array(doc[row])
            keys = np.concatenate([key[sent], whole[told]]).view(np.int64)
            columns = [ids.take(take), batch.column("content").take(take), pa.array(number[row], pa.int32())]
            columns += [pa.array(np.arange(len(row)) >= len(sent)), pa.array(keys)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "content", "start", "told", "key"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, content long, start int, told boolean, key long"
    found = spread_told(docs.select("doc_id", "content", "text").mapInArrow(collect, schema))
    ordered = Window.partitionBy("key", "told").orderBy("doc_id", "start").rowsBetween(Window.unboundedPreceding, 0)
    found = found.withColumn("earliest", F.first(F.struct("doc_id", "start", "content")).over(ordered))
    itself = F.col("doc_id").eqNullSafe(F.col("earliest.doc_id")) & (F.col("start") == F.col("earliest.start"))
    found = found.where(F.col("told") | ~itself).repartition("doc_id", "content").groupBy("doc_id", "content", "start")
    # One earlier line is enough; it is read by the hash of its text and its number.
    found = found.agg(F.max("told").alias("told"), F.min(F.when(~F.col("told"), F.col("earliest"))).alias("earliest"))
    ensure_checkpoint_dir(docs.sparkSession)
    other = lambda field: F.when(~F.col("told"), F.col("earliest")[field])
    found = found.select("doc_id", "content", "start", other("content").alias("of"), other("start").alias("line")).checkpoint()
    earlier = lines_of(docs, found.where("of is not null").select("of", "line"))
    return found.join(earlier, ["of", "line"], "left").select("doc_id", "content", "start", "words")


def remove_repeated_lines(docs: DataFrame, least: int = 5, keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with n_lines, n_removed, and ``text`` without the lines that repeat an earlier line.

    A line repeats another if it has the same words, or if both have ``least``
    words or more and one word was replaced, added or left out; white space
    doesn't count.  The earliest stays: that of the smallest doc_id (null
    first), then the first in its text; rows that share doc_id and text are one
    document.  Lines without words always stay.  All rows stay, and a text all of whose lines go becomes
    empty; null texts stay null, with 0 lines.  Input columns named n_lines or
    n_removed are replaced; ``keep`` names those to return (all).
    """
    names = [c for c in docs.columns if c not in ("n_lines", "n_removed") and (keep is None or c in keep or c == "text")]
    content, repeated = texts.unused(docs, "_content"), texts.unused(docs, "_gone")
    docs = docs.select(*dict.fromkeys([*names, "doc_id"])).withColumn(content, F.xxhash64("text"))
    gone = repeated_lines(docs.select("doc_id", F.col(content).alias("content"), "text"), least)
    gone = gone.groupBy("doc_id", "content").agg(F.collect_list(F.struct("start", "words")).alias(repeated))
    same = docs.doc_id.eqNullSafe(gone.doc_id) & (docs[content] == gone.content)
    joined = docs.join(gone, same, "left").select(*(docs[c] for c in names), gone[repeated])

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        sizes, removed, kept = [], [], []
        for text, gone in zip(batch.column("text").to_pylist(), batch.column(repeated).to_pylist()):
            sizes.append(0 if text is None else text.count("\n") + 1)
            if gone:
                held = text.split("\n")
                gone = {g["start"] for g in gone if g["words"] is None or one_apart(held[g["start"]].encode(), g["words"], least)}
                text = "\n".join(line for i, line in enumerate(held) if i not in gone)
            removed.append(len(gone or ()))
            kept.append(text)
        return [pa.array(kept, pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())]
    found = texts.map_texts(joined, compute, "text string, n_lines long, n_removed long", also=[repeated])
    return found.select(*names, "n_lines", "n_removed")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the lines that repeat earlier ones, and how many went."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
