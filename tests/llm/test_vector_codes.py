"""Vector codes against plain Python arithmetic on small vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from hearth.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, vector int"


def plain_codes(rows):
    """The same rules, one distance at a time."""
    kept = [(i, [math.floor(1024 * x) for x in v], g) for i, v, g in rows
            if v and None not in v and all(map(math.isfinite, v))]
    width = len(kept[0][1]) // 4
    part = lambda v, p: v[p * width:(p + 1) * width]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [[part(v, p) for _, v, _ in sorted(kept)[:256]] for p in range(4)]
    nearest = lambda v, p: min(range(len(books[p])), key=lambda k: (apart(part(v, p), books[p][k]), k))
    for _ in range(4):
        for p in range(4):
            members = {}
            for _, v, _ in kept:
                members.setdefault(nearest(v, p), []).append(part(v, p))
            for k, m in members.items():
                books[p][k] = [sum(c) // len(m) for c in zip(*m)]
    found = []
    for i, v, g in kept:
        code = [nearest(v, p) for p in range(4)]
        found.append((i, bytes(code).hex(), sum(apart(part(v, p), books[p][k]) for p, k in enumerate(code)), g))
    by_label = {g: sum(f[2] for f in found if f[3] == g) for g in {f[3] for f in found}}
    return sorted((i, c, e, by_label[g]) for i, c, e, g in found), books


@pytest.mark.parametrize("count", [3, 300])
def test_codes_match_plain_arithmetic(spark, count):
    rng = random.Random(count)
    rows = [(i, [float(np.float32(rng.gauss(0, 0.2))) for _ in range(8)], rng.choice([None, 1, 2]))
            for i in range(count)]
    rows += [(count + k, rows[k][1], 1) for k in range(3)]  # copies
    odd = [(9000, None, 1), (9001, [0.1] * 7 + [None], 1), (9002, [math.nan] * 8, 2), (9003, [math.inf] * 8, None),
           (9004, [], 1)]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], SCHEMA).repartition(5)
    codes, entries = vector_codes.compress_vectors(frame)
    want, books = plain_codes(rows)
    assert sorted(tuple(r) for r in codes.collect()) == want
    assert entries.tolist() == books


def test_odd_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    codes, entries = vector_codes.compress_vectors(nothing)
    assert codes.isEmpty() and entries.size == 0
    mixed = spark.createDataFrame([(1, [0.0] * 4, 1, "", 0), (2, [0.0] * 8, 1, "", 0), (None, [1e30] * 4, 1, "", 0)],
                                  SCHEMA)
    assert {r.vec_id for r in vector_codes.compress_vectors(mixed)[0].collect()} == {1, None}
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(mixed.selectExpr("vec_id", "array(1f) embedding", "label"))


def test_masks_hold_exactly_the_entries_in_range():
    rng = np.random.default_rng(5)
    book = vector_codes.Codebook(rng.integers(-50, 50, (130, 3)))
    parts, radius = rng.integers(-60, 60, (200, 3)), rng.integers(0, 40, 200)
    want = (np.abs(parts[:, None] - book.entries[None]) <= radius[:, None, None]).all(axis=2)
    assert (book.within(parts, radius) == want).all()
