"""Cheapest repair of broken conversations, by Knuth's lightest derivation.

A sound conversation is an optional system message and then user and assistant
in turn.  Each message can be kept, given the other role or deleted, and empty
messages can be inserted, at a cost.  A repair of a run of messages is an item
(run, role before it, last role in it) with its cost and edits; two items of
neighbouring runs make one of the joined run.  An agenda pops the lightest item
first, so an item is final when popped, and the search ends when the item of the
whole conversation is.  Long conversations are cut into runs that different
tasks repair, and only the runs' items are joined.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabml.llm.texts import slices
from tabml.operators.ranking import join_null_safe

#: Cost of each edit: keep, rerole, delete, insert; and of leaving a truncated text as it is.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
#: Messages, or items of runs, that one agenda joins.
RUN = 64
#: The roles (by initial, "-" for none yet) that may follow each role.
FOLLOWS = {"-": "su", "s": "u", "u": "a", "a": "u"}
SPACE = " \\t\\n\\u000b\\f\\r"

#: (role before, last role) -> (cost, messages, edits); the order of these tuples is that of the agenda.
Item = tuple[int, int, str]
Items = dict[tuple[str, str], Item]


def message_items(code: str) -> Items:
    """Ways to treat one message: its role's initial, in upper case if truncated, or a digit if it must go."""
    items = {(at, at): (DELETE, 1, "D") for at in FOLLOWS}
    if not code.isdigit():
        extra = TRUNCATED if code.isupper() else 0
        for before, after in FOLLOWS.items():
            for role in after:
                if role == code.lower():
                    items[before, role] = (KEEP + extra, 1, "K")
                elif role != "s":
                    items[before, role] = (REROLE + extra, 1, "R")
    return items


def lightest(runs: list[Items], goals: Iterable[tuple[str, str]] = ()) -> Items:
    """The lightest items of all ``runs`` joined, or only the first of ``goals`` to become final.

    Weights compare by cost, messages covered and edits.  Joining never gives a
    weight below those joined, and keeps their order: of one run, no cheapest
    list of edits begins another.  So the agenda needs no second look at an item.
    """
    joins: dict[int, tuple[int, int, bool]] = {}  # run -> its neighbour, the run they make, whether it is the left one
    level, total = list(range(len(runs))), len(runs)
    while len(level) > 1:
        above = []
        for left, right in zip(level[::2], level[1::2]):
            joins[left], joins[right] = (right, total, True), (left, total, False)
            above.append(total)
            total += 1
        level = above + level[len(level) // 2 * 2 :]
    root, goals = level[0], set(goals)
    agenda = [(*weight, run, *ends) for run, items in enumerate(runs) for ends, weight in items.items()]
    heapify(agenda)
    final: list[Items] = [{} for _ in range(total)]
    while agenda:
        cost, size, edits, run, before, last = heappop(agenda)
        if (before, last) in final[run]:
            continue
        final[run][before, last] = (cost, size, edits)
        if run == root and (before, last) in goals:
            return {(before, last): (cost, size, edits)}
        if run < len(runs) and before in "ua":  # an empty message may come first
            for earlier, after in FOLLOWS.items():
                if before in after:
                    heappush(agenda, (cost + INSERT, size, "I" + edits, run, earlier, last))
        if run != root:
            other, joined, is_left = joins[run]
            for (start, end), (more, n, text) in final[other].items():
                if is_left and start == last:
                    heappush(agenda, (cost + more, size + n, edits + text, joined, before, end))
                elif not is_left and end == before:
                    heappush(agenda, (cost + more, size + n, text + edits, joined, start, last))
    return final[root]


@lru_cache(maxsize=20_000)
def run_items(codes: str) -> Items:
    return lightest([message_items(c) for c in codes])


def cheapest_edits(runs: list[Items]) -> tuple[int, str]:
    """Cost and edits (K, R, D, I in order) of the cheapest repair of a conversation, given its runs' items."""
    while len(runs) > RUN:
        runs = [lightest(runs[i : i + RUN]) for i in range(0, len(runs), RUN)]
    end = {(at, at): (0, 0, "") for at in FOLLOWS}
    [(cost, _, edits)] = lightest([*runs, end], goals=[("-", "-"), ("-", "a")]).values()
    return cost, edits


def ordered_messages(messages: DataFrame) -> DataFrame:
    """Conversation, turn, role, text and the text's digest; null roles and texts are one space."""
    text = F.coalesce("text", F.lit(" "))
    return messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest")
    )


def message_codes(messages: DataFrame) -> DataFrame:
    """conv_id, turn, role, digest, fault (blank, duplicate, truncated or null) and ``code`` as in :func:`message_items`.

    Of equal messages of one turn all have the same fault here; all but the first are duplicates.
    """
    ending = F.substring(F.expr(f"trim(TRAILING '{SPACE}' FROM text)"), -1, 1)
    rows = ordered_messages(messages).withColumn("ending", ending).drop("text")
    same = ["conv_id", "role", "digest"]
    said = rows.groupBy(*same).agg(
        F.count("*").alias("times"), F.min("turn").alias("first"), F.max(F.col("turn").isNull()).alias("unnumbered")
    )
    said = said.where("times > 1").select(*same, F.when(~F.col("unnumbered"), F.col("first")).alias("first"), F.lit(True).alias("again"))
    rows = join_null_safe(rows, said, same, "left")
    fault = (
        F.when(F.col("ending") == "", "blank")
        .when(F.col("again") & ~F.col("turn").eqNullSafe(F.col("first")), "duplicate")
        .when(~F.col("ending").isin(".", "!", "?"), "truncated")
    )
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return rows.select("conv_id", "turn", "role", "digest", fault.alias("fault"), initial.alias("code"))


def coded_runs(messages: DataFrame) -> DataFrame:
    """Runs of neighbouring messages: conv_id, at (their order), codes, faults counted, and the items of the run."""
    order = ["conv_id", "turn", "role", "digest"]
    rows = message_codes(messages).repartitionByRange(*order).sortWithinPartitions(*order)
    items = "items array<struct<before: string, last: string, cost: long, size: long, edits: string>>"
    kind = messages.schema["conv_id"].dataType
    schema = T.StructType([T.StructField("conv_id", kind), *T.StructType.fromDDL(f"at long, codes string, duplicate long, {items}")])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = TaskContext.get().partitionId() << 40
        before, conv, codes, duplicates = None, None, [], 0
        made: list[dict] = []

        def close() -> None:
            nonlocal at, codes, duplicates
            if codes:
                found = [dict(before=b, last=e, cost=c, size=n, edits=t) for (b, e), (c, n, t) in run_items("".join(codes)).items()]
                made.append(dict(conv_id=conv, at=at, codes="".join(codes), duplicate=duplicates, items=found))
                at, codes, duplicates = at + 1, [], 0

        for batch in batches:
            for *key, fault, code in zip(*(c.to_pylist() for c in batch.columns)):
                if key[0] != conv or len(codes) == RUN:
                    close()
                    conv = key[0]
                if key == before and fault != "blank":
                    fault = "duplicate"
                before = key
                duplicates += fault == "duplicate"
                gone = fault in ("blank", "duplicate")
                codes.append("0123"["suax".index(code)] if gone else code.upper() if fault == "truncated" else code)
            if len(made) > 1000:
                yield from pa.Table.from_pylist(made, arrow).to_batches()
                made = []
        close()
        yield from pa.Table.from_pylist(made, arrow).to_batches()

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)
    return rows.mapInArrow(encode, schema)


def lightest_repairs(messages: DataFrame) -> DataFrame:
    """conv_id, blank, duplicate, truncated, illegal, cost and audit for each conversation of ``messages``.

    Messages (conv_id, turn, role, text) are taken by turn, nulls first, ties by
    role and the text's digest.  One is blank without a character other than
    white space, else duplicate if its role and text came before, else truncated
    if its last such character isn't ``.``, ``!`` or ``?``.  Blank and duplicate
    messages are deleted.  ``illegal`` counts neighbours whose roles may not follow each
    other, before the repair.  ``audit`` holds an initial per edit (Keep, Rerole, Delete, Insert); of
    equally cheap repairs the first in the alphabet counts.  Null roles and texts
    count as one space, messages with a null conv_id as one conversation; an
    empty table gives no row.
    """
    runs = coded_runs(messages)
    whole = runs.groupBy("conv_id").agg(
        F.sum("duplicate").alias("duplicate"), F.sort_array(F.collect_list(F.struct("at", "codes", "items"))).alias("runs")
    )
    legal = {"su", "ua", "au"}

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for i in range(batch.num_rows):
                runs = batch.column("runs")[i].as_py()
                codes = "".join(r["codes"] for r in runs)
                roles = codes.lower().translate(str.maketrans("0123", "suax"))
                illegal = sum(a + b not in legal for a, b in zip(roles, roles[1:]))
                items = [{(x["before"], x["last"]): (x["cost"], x["size"], x["edits"]) for x in r["items"]} for r in runs]
                gone, cut = len(re.findall("[0-9]", codes)), len(re.findall("[A-Z]", codes))
                made.append((gone, cut, illegal, *cheapest_edits(items)))
            columns = [pa.array(c) for c in zip(*made)] if made else [pa.array([], t) for t in [pa.int64()] * 4 + [pa.string()]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("duplicate"), *columns], ["conv_id", "duplicate", "gone", "truncated", "illegal", "cost", "audit"]
            )

    kind = T.StructType([messages.schema["conv_id"], *T.StructType.fromDDL("duplicate long, gone long, truncated long, illegal long, cost long, audit string")])
    found = whole.mapInArrow(solve, kind)
    return found.select("conv_id", (F.col("gone") - F.col("duplicate")).alias("blank"), "duplicate", "truncated", "illegal", "cost", "audit")


def repaired_messages(messages: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, at (from 0), edit, role and text, each conversation in order in one partition.

    ``repairs`` holds conv_id and audit as :func:`lightest_repairs` gives them.
    Inserted messages have the missing role and an empty text.  A conversation's
    messages stream through one task, which holds a few megabytes of them.
    """
    rows = ordered_messages(messages).select("conv_id", F.lit(True).alias("message"), "turn", "role", "digest", "text")
    plans = repairs.select("conv_id", F.lit(False), F.lit(None), F.lit(None), F.lit(None), "audit")
    both = rows.union(plans).repartition("conv_id").sortWithinPartitions("conv_id", "message", "turn", "role", "digest")
    schema = T.StructType([messages.schema["conv_id"], *T.StructType.fromDDL("at long, edit string, role string, text string")])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, edits, step, last, at = None, "", 0, "-", 0
        made: list[tuple] = []

        def add(edit: str, role: str | None, text: str) -> None:
            nonlocal last, at
            role = role or ("assistant" if last == "u" else "user")
            made.append((conv, at, edit, role, text))
            last, at = role[:1], at + 1

        def insert() -> None:
            nonlocal step
            while edits[step : step + 1] == "I":
                add("I", None, "")
                step += 1

        for batch in slices(batches, "text"):
            for key, message, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "message", "role", "text"))):
                if not message:
                    insert()
                    conv, edits, step, last, at = key, text, 0, "-", 0
                    continue
                insert()
                edit = edits[step]
                step += 1
                if edit != "D":
                    add(edit, role if edit == "K" else None, text)
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), types)], names)
                made.clear()
        insert()
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), types)], names)

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)
    types, names = arrow.types, arrow.names
    return both.select("conv_id", "message", "role", "text").mapInArrow(apply, schema)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and SHA-256 (hex) of the lines ``role:text`` of conversations that lie in order in their partitions."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state = None, None
        for batch in slices(batches, "text"):
            ids, done = [], []
            for key, at, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "at", "role", "text"))):
                if at == 0:
                    if state:
                        ids.append(conv)
                        done.append(state.hexdigest())
                    conv, state = key, hashlib.sha256()
                state.update(f"{chr(10) if at else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.column("conv_id").type), pa.array(done, pa.string())], ["conv_id", "sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([conv], batch.column("conv_id").type), pa.array([state.hexdigest()])], ["conv_id", "sha256"])

    return repaired.mapInArrow(digest, T.StructType([repaired.schema["conv_id"], T.StructField("sha256", T.StringType())]))


def repair_report(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and digest of the repaired text for each distinct conv_id of ``conversations``.

    ``gaps`` counts the turn numbers missing between a conversation's first and
    last; null turns don't count.  A conversation without messages has zeros, no edits and
    the digest of an empty text.
    """
    turns = messages.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).cast("long").alias("gaps")
    )
    repairs = lightest_repairs(messages).checkpoint()
    digests = conversation_digests(repaired_messages(messages, repairs))
    found = conversations.select("conv_id").distinct()
    for part in (turns, repairs, digests):
        found = join_null_safe(found, part, ["conv_id"], "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select(
        "conv_id",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
