"""Conversation repair against every possible repair, on messages made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from tabml.llm import conversations
from tabml.llm.conversations import cheapest_edits, run_items

SOUND = re.compile("(s?(ua)+)?")
WHITE = " \t\n\x0b\x0c\r"


def all_repairs(codes: str, inserts: int):
    """(cost, edits, roles) of every repair with at most ``inserts`` inserted messages."""
    if inserts:
        for cost, edits, roles in all_repairs(codes, inserts - 1):
            for role in "ua":
                yield cost + 3, "I" + edits, role + roles
    if not codes:
        yield 0, "", ""
        return
    for cost, edits, roles in all_repairs(codes[1:], inserts):
        yield cost + 4, "D" + edits, roles
        if not codes[0].isdigit():
            left = 3 * codes[0].isupper()
            yield cost + left, "K" + edits, codes[0].lower() + roles
            for role in "ua":
                yield cost + 3 + left, "R" + edits, role + roles


def cheapest(codes: str) -> tuple[int, str]:
    return min((cost, edits) for cost, edits, roles in all_repairs(codes, 2) if SOUND.fullmatch(roles))


def by_endings(codes: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair, from the last message to the first."""
    follows = {"-": "su", "s": "u", "u": "a", "a": "u"}

    def with_inserts(best):
        for _ in range(2):
            best = {b: min([best[b], *((3 + best[r][0], "I" + best[r][1]) for r in follows[b] if r != "s")]) for b in follows}
        return best

    best = with_inserts({at: (0 if at in "-a" else 10**9, "") for at in follows})
    for code in reversed(codes):
        now = {b: (4 + best[b][0], "D" + best[b][1]) for b in follows}
        for before in "" if code.isdigit() else follows:
            for role in follows[before]:
                if role != "s" or code.lower() == "s":
                    cost, edit = (0, "K") if role == code.lower() else (3, "R")
                    now[before] = min(now[before], (cost + 3 * code.isupper() + best[role][0], edit + best[role][1]))
        best = with_inserts(now)
    return best["-"]


def test_every_short_conversation():
    for n in range(4):
        for codes in map("".join, product("suaxSUA0", repeat=n)):
            assert cheapest_edits([run_items(codes)] if codes else []) == by_endings(codes) == cheapest(codes), codes


def test_cutting_a_conversation_changes_nothing():
    rnd = random.Random(4)
    for _ in range(20):
        codes = "".join(rnd.choices("suaxSUAX012", weights=[1, 6, 6, 1, 1, 2, 2, 1, 1, 1, 1], k=300))
        cuts = sorted(rnd.sample(range(1, 300), 90))
        pieces = [codes[a:b] for a, b in zip([0, *cuts], [*cuts, 300])]
        assert cheapest_edits([run_items(p) for p in pieces]) == cheapest_edits([run_items(codes)]) == by_endings(codes)


def expected(rows: list[tuple]) -> tuple:
    rows = [(t, r or " ", " " if x is None else x) for _, t, r, x in rows]
    rows.sort(key=lambda m: (m[0] is not None, m[0] or 0, m[1], hashlib.sha256(m[2].encode()).digest()))
    seen, codes, faults = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        body = text.rstrip(WHITE)
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        initial = role[0] if role[0] in "sua" else "x"
        codes += "0" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, edits = by_endings(codes)
    out, left, last = [], iter(rows), ""
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(left)[1:]
        if edit != "D":
            role = role if edit == "K" else "assistant" if last == "u" else "user"
            out.append(f"{role}:{text}")
            last = role[0]
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, *faults.values(), illegal, cost, edits, hashlib.sha256("\n".join(out).encode()).hexdigest())


def test_report(spark):
    rnd = random.Random(8)
    rows = []
    for conv in [None, *range(60)]:
        for _ in range(rnd.randrange(1, 6)):
            role = rnd.choice(["user", "assistant", "assistant", "system", "tool", None])
            text = rnd.choice(["Yes.", "No!", "Why?\n", "and then", "", " \t", None, "Fine. ", f"Number {rnd.random()}."])
            rows.append((conv, rnd.choice([None, 1, 2, 3, 5, 8]), role, text))
    rows += [(100, 1, "user", "long " * 300_000 + "."), (100, 2, "assistant", "Short.")]
    schema = "conv_id long, turn long, role string, text string"
    messages = spark.createDataFrame(rows, schema).selectExpr("*", "'x' as digest", "1 as cost", "2 as codes").repartition(5)
    ids = spark.createDataFrame([(c,) for c in [None, None, *range(60), 100, 101]], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(messages, ids).collect()}
    assert len(found) == 63
    for conv in found:
        assert found[conv] == expected([r for r in rows if r[0] == conv]), conv


def test_long_conversation_is_repaired_in_runs(spark):
    rows = [(7, i, "user" if i % 2 else "assistant", f"Line {i}." if i % 50 else "cut off") for i in range(1, 2001)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(6)
    [found] = conversations.lightest_repairs(messages).collect()
    assert (found.truncated, found.illegal, found.blank, found.duplicate) == (1, 0, 0, 39)
    repaired = conversations.repaired_messages(messages, spark.createDataFrame([found])).orderBy("at").collect()
    assert SOUND.fullmatch("".join(r.role[0] for r in repaired))
    assert [r.at for r in repaired] == list(range(len(repaired)))


def test_no_messages(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.lightest_repairs(empty).count() == 0
    assert conversations.repair_report(empty, empty).count() == 0
