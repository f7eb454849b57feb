"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
import runpy
from collections import Counter

import pytest

from hearth.llm import lexical_search, near_duplicates

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [t.translate({c: c + 32 for c in range(65, 91)}) for t in TERM.findall(text or "")]


def scored_one_by_one(docs, items, best=20):
    held = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    total, holders = sum(sum(c.values()) for _, c in held), Counter(t for _, c in held for t in c)
    found = []
    for item, text in items:
        scores = {}
        for i, counts in held:
            m = 75 + 25 * sum(counts.values()) * len(held) // total
            s = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holders[t] + 1)))
                    * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t in terms(text))
            scores[i] = max(s, scores.get(i, 0))
        ranked = sorted(((-s, i) for i, s in scores.items() if s > 0))[:best]
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(ranked, 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [200_000, 30])
def test_best_documents_are_found_exactly(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", block)
    monkeypatch.setattr(lexical_search, "BLOCK_BITS", 1 << 16)
    rng = random.Random(block)
    vocabulary = [f"w{k}" for k in range(600)]
    weights = [1 / (k + 1) for k in range(600)]
    docs = [(i, " ".join(rng.choices(vocabulary, weights, k=rng.choice([3, 40, 40, 300])))) for i in range(700)]
    docs += [(700 + i, docs[5][1]) for i in range(40)]  # a group of copies larger than a result
    items = [(i, " ".join(rng.choices(vocabulary, weights, k=15))) for i in range(12)] + [(50, docs[5][1])]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(6)
    got = lexical_search.search(frame, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(tuple(r) for r in got.collect()) == scored_one_by_one(docs, items)


def test_odd_rows(spark, corpus, nothing, texts):
    items = [(1, "two WORDS, two more"), (2, ""), (3, None), (4, "漢字 é漢字 na na"), (5, "absent"), (6, texts[0][1])]
    frame = spark.createDataFrame([*items, (None, "two")], "item_id long, text string")
    got = sorted(tuple(r) for r in lexical_search.search(corpus, frame, best=3).collect())
    assert got == scored_one_by_one(texts, items, best=3)
    assert lexical_search.search(nothing, frame).isEmpty()
    assert lexical_search.search(corpus, frame.limit(0)).isEmpty()


@pytest.mark.parametrize("module, name", [(lexical_search, "LEVEL_KEYS"), (near_duplicates, "PERMUTATIONS")])
def test_hash_constants_do_not_depend_on_what_was_loaded_before(module, name):
    assert (runpy.run_path(module.__file__)[name] == getattr(module, name)).all()
