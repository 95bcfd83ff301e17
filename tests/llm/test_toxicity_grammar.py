"""The composed grammar against the rules written out, over every short clause."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pytest

from tabml.llm import toxicity

FACTORS = {"negation": 0.5, "speech": 0.8, "target": 1.5}


def by_rules(symbols, weights) -> float:
    heaviest, has_target = 0.0, "target" in symbols
    for i, symbol in enumerate(symbols):
        if symbol == "insult" or symbol == "threat" and has_target:
            factor = 0.5 if "negation" in symbols[max(0, i - toxicity.REACH) : i] else 1.0
            factor *= 0.8 if "speech" in symbols[:i] else 1.0
            heaviest = max(heaviest, (weights[i] or toxicity.THREATENED) * factor * (1.5 if has_target else 1.0))
    return heaviest


def test_every_short_clause():
    rules = toxicity.grammar(FACTORS)
    for n in range(6):
        for symbols in product(["word", "negation", "speech", "target", "threat", "insult"], repeat=n):
            weights = [2.0 + i if x == "insult" else 0.0 for i, x in enumerate(symbols)]
            assert toxicity.clause_weight(symbols, weights, rules) == pytest.approx(by_rules(symbols, weights)), symbols


def test_ways_of_saying_are_learned(spark):
    # A made-up insult that is harmless in reported speech, and a rare one.
    rows = [(f"{'he said' if i % 2 else 'what'} a zorgblat number {i}", 1 - i % 2 if i % 20 else 1) for i in range(400)]
    rows += [(f"a plain sentence number {i}", 0) for i in range(4000)]
    rows = spark.createDataFrame(rows, "text string, toxic int")
    lexicon = toxicity.Lexicon(hashes("zorgblat"), np.array([4.0]), 0.0, -3.0, toxicity.FACTORS)
    learned = toxicity.learn_factors(rows, lexicon, 200, 4200)
    assert learned["speech"] < 0.7 * toxicity.FACTORS["speech"] and learned["negation"] == toxicity.FACTORS["negation"]
    docs = spark.createDataFrame([(1, "she isn't a zorgblat"), (2, "you zorgblat"), (3, "I will kill time"), (4, "they kill")], "doc_id int, text string")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, lexicon).collect()}
    assert score[2] > score[1] > score[3] == pytest.approx(1 / (1 + math.exp(3.0))) and score[4] > 0.9


def hashes(word: str):
    import pyarrow as pa

    from tabml.llm import texts
    data, at = texts.flat(pa.array([word]))
    return texts.word_hashes(data, at[:-1], at[1:])
