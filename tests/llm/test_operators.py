"""The text and embedding operations against brute force, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from tabml.llm import decontaminate, embeddings, language, lines, packing, secrets, simhash, substrings, tokens, toxicity

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def texts_of(seed: int, letters: str, most: int) -> list[tuple[int, str | None]]:
    rnd = random.Random(seed)
    made = lambda: " ".join(rnd.choice(letters) for _ in range(rnd.randrange(most)))
    rows = [(i, "\n".join(made() for _ in range(rnd.randrange(1, 5)))) for i in range(80)]
    return [*rows, (900, None), (901, ""), (902, " \n "), (903, "ha " * 3000), (904, rows[3][1]), (905, rows[3][1])]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(texts_of(3, "ab", 30), "doc_id long, text string").selectExpr("*", "1 as n_words").repartition(4)


@pytest.fixture(scope="module")
def tokenizer() -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return tokens.tokenizer_file("byte_bpe_50k.json")


def test_repeated_passages(docs):
    found = {r.doc_id: r for r in substrings.remove_repeats(docs, length=6).collect()}
    seen = set()
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        words, gone = WORDS.findall(r.text or ""), set()
        for i in range(len(words) - 5):
            window = tuple(words[i : i + 6])
            gone |= set(range(i, i + 6)) if window in seen else set()
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (found[r.doc_id].n_words, found[r.doc_id].n_removed, found[r.doc_id].kept) == (len(words), len(gone), kept)


def apart(x: list[str], y: list[str]) -> bool:
    x, y = sorted((x, y), key=len)
    i = next((i for i, (a, b) in enumerate(zip(x, y)) if a != b), len(x))
    return len(y) - len(x) > 1 or (x[i + 1 :] != y[i + 1 :] if len(x) == len(y) else x[i:] != y[i + 1 :])


def test_repeated_lines(spark):
    docs = spark.createDataFrame(texts_of(5, "abc", 12), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.text for r in lines.remove_repeated_lines(docs).collect()}
    seen: list[list[str]] = []
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        kept = []
        for line in r.text.split("\n") if r.text is not None else []:
            words = WORDS.findall(line)
            if not words or all(words != s and (min(len(words), len(s)) < 5 or apart(words, s)) for s in seen):
                kept.append(line)
            seen.append(words)
        assert found[r.doc_id] == (None if r.text is None else "\n".join(kept))


def test_repeated_short_lines(spark):
    rows = [(1, "All rights reserved.\n\n版权所有\nBack to top"), (2, "版权所有\nAll  rights reserved.\n\nBack to start")]
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in found} == {1: (rows[0][1], 0), 2: ("\nBack to start", 2)}


def test_lines_are_found_by_number(spark):
    held = ["", "\na b\n", "\n\n", "é c\nd", "", "\n", "e", None]
    rows = [*enumerate(held), (3, held[3])]
    docs = spark.createDataFrame(rows, "content long, text string").coalesce(1)
    expected = {(i, j): line for i, t in enumerate(held) if t is not None for j, line in enumerate(t.split("\n"))}
    wanted = spark.createDataFrame(list(expected), "of long, line int")
    assert {(r.of, r.line): bytes(r.words).decode() for r in lines.lines_of(docs, wanted).collect()} == expected


def test_lines_one_word_apart():
    rnd = random.Random(6)
    for _ in range(3000):
        x, y = ([rnd.choice("ab") for _ in range(rnd.randrange(1, 8))] for _ in range(2))
        near = x == y or (min(len(x), len(y)) >= 3 and not apart(x, y))
        assert lines.one_apart(" ".join(x).encode(), "\t ".join(y).encode(), 3) == near


def test_fingerprint_groups(docs):
    found = simhash.near_duplicates(docs, words=4, bits=4).collect()
    prints = np.array([r.fingerprint for r in found]).view(np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    for _ in found:
        near = near @ near
    ids = np.array([r.doc_id for r in found])
    assert [r.component_id for r in found] == [int(ids[row].min()) for row in near]


def test_anchors_cover_all_close_pairs():
    rnd = np.random.default_rng(1)
    x = rnd.integers(0, 2**32, 2000, dtype=np.uint64).astype(np.uint32)
    golay, hamming = simhash.codes()
    assert len(np.unique(golay.word(np.arange(1 << 23)))) == 1 << 12 and len(np.unique(hamming.word(np.arange(128)))) == 16
    assert simhash.anchor(x).max() < 1 << 18


def test_benchmark_matches(spark):
    items = spark.createDataFrame([(1, "one two three four five six"), (2, "Seven eight"), (3, None), (4, "")], "item_id long, text string")
    docs = spark.createDataFrame(
        [(1, "x ONE two, three four five y"), (2, "seven nine eight"), (3, None), (4, "a seven-eight b"), (5, "one two three")],
        "doc_id long, text string",
    )
    found = {r.doc_id: r for r in decontaminate.mark_contaminated(docs, items, length=4).collect()}
    assert [(m["item"], m["start"], m["length"]) for m in found[1].matches] == [("1", 1, 5)]
    assert [(m["item"], m["start"], m["length"]) for m in found[4].matches] == [("2", 1, 2)]
    assert [found[i].n_hit for i in range(1, 6)] == [5, 0, 0, 2, 0]
    assert decontaminate.mark_contaminated(docs, items.limit(0)).where("contaminated").count() == 0


def test_tokens_equal_library(tokenizer):
    from tokenizers import Tokenizer
    import pyarrow as pa

    rnd = random.Random(2)
    odd = ["", " ", "it's", "\n's", "a<|endoftext|> b", "x  y\n\n", "é 日本 12½"]
    odd += ["".join(rnd.choice(" '\nstrevlmé1!?") for _ in range(rnd.randrange(25))) for _ in range(500)]
    known, library = tokens.Encoder(tokenizer), Tokenizer.from_file(tokenizer)
    ids, at = known.ids(pa.array(odd))
    for i, text in enumerate(odd):
        assert ids[at[i] : at[i + 1]].tolist() == library.encode(text, add_special_tokens=False).ids
    for text in odd[:60]:
        expected = [len(library.encode(text[:k], add_special_tokens=False).ids) for k in range(len(text) + 1)]
        assert known.prefixes(text).tolist() == expected


def test_longest_prefix_within_a_limit(spark, tokenizer):
    rnd = random.Random(8)
    odd = [None, "", "x\n\ny", "a  <|endoftext|>  b", "!<|endoftext|>?", "it'll  \n  we've"]
    odd += ["".join(rnd.choice([*" \n\n 'strevlmé1!?", "<|endoftext|>"]) for _ in range(rnd.randrange(25))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string").coalesce(1)
    known = tokens.Encoder(tokenizer)
    counts = [[known.count((text or "")[:k]) for k in range(len(text or "") + 1)] for text in odd]
    for limit in (1, 2, 5):
        for r in tokens.count_tokens(docs, tokenizer, limit).collect():
            held = counts[r.doc_id]
            fits = len(held) - 1 if held[-1] <= limit else max(k for k, n in enumerate(held) if n <= limit)
            assert (r.n_tokens, r.n_fitting) == (held[-1], fits), (r.text, limit)


def test_packing_round_trip(docs, tokenizer):
    pieces = packing.cut_tokens(docs, tokenizer, length=64, keep=["doc_id"])
    rows = packing.pack(pieces, 2, by=["doc_id", "start"], capacity=64).collect()
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(held))])
        assert [o for o, _ in sorted(held)] == ends[:-1].tolist() and ends[-1] <= 64
    assert sum(len(r.ids) // 4 for r in rows) == sum({r.doc_id: r.doc_tokens for r in rows}.values())


def test_ledger_scans_only_new_contents(spark, tmp_path):
    # Credentials made up for this test.
    first = spark.createDataFrame([(1, "token = abcdefghijkl"), (2, None), (3, "token = short")], "doc_id long, text string")
    more = first.union(spark.createDataFrame([(4, "token = abcdefghijkl"), (5, "AKIAABCDEFGHIJKLMN0")], first.schema))
    ledger = str(tmp_path / "ledger")
    secrets.find_secrets(first, ledger).collect()
    before = secrets.read_ledger(spark, ledger).count()
    found = {r.doc_id: [f.kind for f in r.findings] for r in secrets.find_secrets(more, ledger).collect()}
    assert found == {1: ["assign"], 2: [], 3: [], 4: ["assign"], 5: ["access"]}
    assert secrets.read_ledger(spark, ledger).count() == before + len(secrets.RULES)


def test_languages(spark):
    rows = [("en", "the house and the other thing were there"), ("de", "das haus und der andere stein ist nicht schön")] * 20
    labelled = spark.createDataFrame([(t + f" {i}", lang) for i, (lang, t) in enumerate(rows)], "text string, lang string")
    docs = spark.createDataFrame([(1, "the other house"), (2, "der stein und das"), (3, None), (4, "12 — !"), (5, "")], "doc_id long, text string")
    found = language.identify(docs, *language.learn(labelled)).collect()
    assert [r.lang_pred for r in sorted(found, key=lambda r: r.doc_id)] == ["en", "de", "und", "und", "und"]


def test_toxicity(spark):
    # Insults made up for this test.
    rnd = random.Random(4)
    plain = lambda: " ".join("".join(rnd.choice("aeionrst") for _ in range(6)) for _ in range(30))
    labelled = [(plain() + (" zorgblat" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    lexicon = toxicity.learn(spark.createDataFrame(labelled, "text string, toxic int"))
    docs = spark.createDataFrame([(1, "you are a zorgblat"), (2, plain()), (3, None), (4, "")], "doc_id long, text string")
    found = {r.doc_id: r.score >= 0.3 for r in toxicity.score_toxicity(docs, lexicon).collect()}
    assert found == {1: True, 2: False, 3: False, 4: False}


def test_embedding_links(spark):
    rnd = np.random.default_rng(3)
    base = rnd.normal(size=(40, 16))
    near = np.concatenate([base, base[:10] + 0.02 * rnd.normal(size=(10, 16)), base[:3]])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(near)] + [(90, None, 1), (91, [0.0] * 16, 1), (92, near[0].tolist(), None)]
    found = {r.vec_id: r for r in embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = near / np.linalg.norm(near, axis=1)[:, None]
    links = (unit @ unit.T >= 0.98) & (np.arange(len(near))[:, None] % 2 == np.arange(len(near)) % 2)
    assert [found[i].n_links for i in range(len(near))] == (links.sum(1) - 1).tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in (90, 91, 92))


def test_embedding_blocks(spark):
    rnd = np.random.default_rng(5)
    unit = rnd.normal(size=16) + 0.15 * rnd.normal(size=(600, 16))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    rows = spark.createDataFrame([(i, 1, 1, u.tobytes()) for i, u in enumerate(unit)], "node long, label long, copies long, unit binary")
    grid = embeddings.fit(unit, 0.98, words=2)
    placed = embeddings.cell_rows(rows, spark.sparkContext.broadcast(grid), 50).where("not visits")
    assert placed.count() == 600 and max(r["count"] for r in placed.groupBy("cell", "label", "block").count().collect()) < 100
    found = embeddings.links_in_cells(rows, grid, 0.98, 50).collect()
    links = unit @ unit.T >= 0.98
    counts, group = np.zeros(600, int), np.arange(600)
    for r in found:
        if r.b is None:
            counts[r.a] += r.n
        else:
            group[group == group[r.a]] = group[r.b]
    assert counts.tolist() == (links.sum(1) - 1).tolist()
    reached = links
    for _ in range(10):
        reached = reached @ reached
    assert ((group[:, None] == group) == reached).all()


def test_embeddings_of_several_lengths(spark):
    vectors = [[1.0, 0.0, 2.0], [0.0, 3.0, 1.0], [5.0, 1.0, 0.0], [1.0, 2.0], [1.01, 2.0], [2.0, -1.0], [1.0], [4.0], [-1.0], [1.0, 0.0]]
    rows = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_duplicate_vectors(rows).collect()}
    linked = {3: (1, 3), 4: (1, 3), 6: (1, 6), 7: (1, 6)}
    assert found == {i: linked.get(i, (0, i)) for i in range(len(vectors))}
