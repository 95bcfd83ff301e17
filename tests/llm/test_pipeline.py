"""Each stage of the corpus pipeline on odd rows made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")
STAGES = dict(corpus_pipeline.STAGES)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _gone string, _spans int, _content int, score string, n_words int, _text string"
ENGLISH = "the of and to in is that it was for on are with as his they at be this from have or by one had not but what all were"
GERMAN = "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach"


def prose(seed: int, words: str, n: int = 60) -> str:
    rnd = random.Random(seed)
    return "\n".join(" ".join(rnd.choices(words.split(), k=n // 3)) for _ in range(3))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(i, ENGLISH if i % 2 else GERMAN), "en" if i % 2 else "de") for i in range(40)]
    rows += [(40, rows[3][1], "en"), (41, None, None), (42, "", None), (43, "123 456", "en"), (44, "A line alone.\n\n" + rows[5][1], None)]
    rows += [rows[7], rows[7]]
    made = [(i, text, lang, "s", len(text or ""), "g", 1, 2, "x", 3, "t") for i, text, lang in rows]
    return spark.createDataFrame(made, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    items = [(1, " ".join(prose(9, ENGLISH).split()[:20])), (2, None), (3, "")]
    spark.createDataFrame(items, "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def ids(df) -> list:
    rows = df.collect()
    assert {(r._gone, r._spans, r._content, r.score, r.n_words, r._text) for r in rows} <= {("g", 1, 2, "x", 3, "t")}
    return sorted(r.doc_id for r in rows)


def test_language(spark, docs, tables):
    found = STAGES["language"](spark, docs, tables)
    assert found.columns == docs.columns
    assert ids(found) == sorted([*range(41), 44, 7, 7])
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert ids(STAGES["language"](spark, unlabelled, tables)) == ids(docs)


def test_lines(spark, docs, tables):
    found = STAGES["lines"](spark, docs, tables)
    assert found.columns == docs.columns and ids(found) == ids(docs)
    text = {r.doc_id: r for r in found.collect()}
    assert text[40].text == "" and text[40].n_chars == 0
    assert text[41].text is None and text[42].text == "" and text[44].text.startswith("A line alone.")


def test_near_duplicates(spark, docs, tables):
    found = STAGES["near_duplicates"](spark, docs, tables)
    assert found.columns == docs.columns
    kept = ids(found)
    assert len(kept) == len(set(kept)) and 3 in kept and 40 not in kept and len({41, 42} & set(kept)) == 1


def test_benchmarks(spark, docs, tables):
    found = STAGES["benchmarks"](spark, docs, tables)
    assert found.columns == docs.columns and ids(found) == [i for i in ids(docs) if i != 9]


@pytest.mark.parametrize("only", ["odd", "no text", "none"])
def test_packing(spark, docs, tables, only, monkeypatch):
    import os
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rows = {"odd": docs, "no text": docs.where("doc_id in (41, 42)"), "none": docs.where("doc_id < 0")}[only]
    found = STAGES["packing"](spark, rows, tables).collect()
    assert {r.doc_id for r in found} == set(ids(rows))


@pytest.mark.parametrize("name", ["language", "lines", "near_duplicates", "benchmarks"])
def test_no_documents(spark, docs, tables, name):
    empty = STAGES[name](spark, docs.where("doc_id < 0"), tables)
    assert empty.columns == docs.columns and empty.count() == 0
