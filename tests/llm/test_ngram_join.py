"""Similar documents against a comparison of all pairs, on invented texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from medalytics.llm import ngram_join

DOCS = "doc_id long, text string, n_shingles long, component_id string"


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def all_pairs(rows):
    """(doc_id, size, smallest linked id) by comparing every pair."""
    sets = {i: shingle_set(text) for i, text, *_ in rows}
    group = {i: i for i in sets}

    def of(i):
        return i if group[i] == i else of(group[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((of(a), of(b)))
                group[high] = low
    return sorted((i, len(s), of(i)) for i, s in sets.items())


def edited(rng, words, share):
    return " ".join(rng.choice(["x", "y", "z"]) + w if rng.random() < share else w for w in words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    texts = [None, "", " \n\t ", "One two", "one  TWO", "one two three", "É é", "a b c d e", "A b\x0bc d e"]
    notice = " ".join(f"notice{i}" for i in range(40))  # stands in most texts
    for family in range(6):
        base = [f"w{rng.randrange(400)}" for _ in range(60 + 30 * family)]
        texts += [edited(rng, base, share) + f" {notice}" for share in [0.0, 0.0, 0.01, 0.02, 0.03, 0.04, 0.05, 0.08] * 3]
    texts.append(" ".join(f"long{i % 9000}" for i in range(20_000)))
    rng.shuffle(texts)
    return [(i * 3, text, 5, "made up") for i, text in enumerate(texts)]


@pytest.mark.parametrize("block", [300, 1_000_000])
def test_groups_equal_all_pairs(spark, monkeypatch, rows, block):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", block)
    found = ngram_join.similar_documents(spark.createDataFrame(rows, DOCS).repartition(3))
    expected = all_pairs(rows)
    assert sorted(map(tuple, found.collect())) == expected
    assert 20 < sum(group != i for i, _, group in expected) < len(rows) - 20


def test_frequent_members():
    rng = random.Random(2)
    for _ in range(300):
        lists = [sorted(rng.sample(range(30), rng.randrange(12))) for _ in range(rng.randrange(1, 9))]
        members = [m for x in lists for m in x]
        ends = np.cumsum([len(x) for x in lists]).tolist()
        least = rng.randrange(1, 6)
        counts = {m: sum(m in x for x in lists) for m in range(30)}
        found = list(ngram_join._frequent(members, [0, *ends[:-1]], ends, least))
        assert found == [(m, n) for m, n in counts.items() if n >= least]


def test_repeated_and_missing_ids(spark):
    words = [f"w{i}" for i in range(50)]
    near = " ".join([*words[:-1], "other"])
    rows = [(5, " ".join(words), 1, "x"), (5, "something else", 1, "x"), (9, near, 1, "x"), (None, near, 1, "x"),
            (None, "alone", 1, "x")]
    found = ngram_join.similar_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        (5, 46, 5), (5, 1, 5), (9, 46, 5), (None, 46, 5), (None, 1, None)]))
    assert ngram_join.similar_documents(spark.createDataFrame([], DOCS)).count() == 0
