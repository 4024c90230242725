"""Vector codes against a plain version that compares every vector with every entry."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from medalytics.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows):
    """{vec_id: (code, error, label error)} and the codebooks."""
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label, _ in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 8
    parts = [[v[p * width:(p + 1) * width] for _, v, _ in kept] for p in range(8)]
    books = [[list(x) for x in column[:16]] for column in parts]

    def nearest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(book))

    for _ in range(6):
        for column, book in zip(parts, books):
            near = [nearest(x, book)[1] for x in column]
            for k in set(near):
                own = [x for x, n in zip(column, near) if n == k]
                book[k] = [sum(c) // len(own) for c in zip(*own)]
    found = [[nearest(column[i], book) for column, book in zip(parts, books)] for i in range(len(kept))]
    errors = [sum(e for e, _ in f) for f in found]
    by_label = {}
    for (_, _, label), e in zip(kept, errors):
        by_label[label] = by_label.get(label, 0) + e
    return {i: ("".join(f"{k:02x}" for _, k in f), e, by_label[label])
            for (i, _, label), f, e in zip(kept, found, errors)}, books


@pytest.mark.parametrize("n", [3, 120])
def test_codes_equal_plain_search(spark, n):
    rng = random.Random(n)
    # Few different values, so that parts share beginnings and distances tie.
    rows = [(i, [rng.choice([-0.5, -0.0001, 0.0, 0.25, 0.3]) for _ in range(16)],
             rng.choice([None, 1, 2]), "made up") for i in range(n)]
    rows += [(n, None, 1, "x"), (n + 1, [0.1] * 15 + [None], 1, "x"), (n + 2, [0.1] * 15 + [float("nan")], 1, "x"),
             (n + 3, [float("-inf")] * 16, None, "x"), (n + 4, list(rows[0][1]), None, "x")]
    codes, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA))
    got = {r["vec_id"]: (r["code"], r["error"], r["label_error"])
           for r in vector_codes.with_label_error(codes).collect()}
    expected, plain_books = plain_codes(rows)
    assert got == expected
    assert books.tolist() == plain_books


def test_walk_equals_all_distances(monkeypatch):
    monkeypatch.setattr(vector_codes, "ABREAST", 3)
    rng = np.random.default_rng(5)
    parts = rng.integers(-2, 3, (500, 4))
    parts = parts[np.lexsort(parts.T[::-1])]
    entries = rng.integers(-2, 3, (16, 4))
    distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
    entry, error = vector_codes.nearest(parts, entries)
    assert (entry == distances.argmin(axis=1)).all() and (error == distances.min(axis=1)).all()


def test_odd_tables(spark):
    codes, _ = vector_codes.compress_vectors(spark.createDataFrame([], SCHEMA))
    assert vector_codes.with_label_error(codes).count() == 0
    one = [(7, [1e30] * 8, None, "x"), (7, [1e30] * 8, None, "x"), (8, [0.5], None, "x")]
    codes, _ = vector_codes.compress_vectors(spark.createDataFrame(one, SCHEMA))
    assert [(r["vec_id"], r["error"]) for r in codes.collect()] == [(7, 0), (7, 0)]
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [0.5] * 9, None, "x")], SCHEMA))
