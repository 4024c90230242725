"""Manifest roots and proofs against a plain recursive tree over invented documents."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from medalytics.llm import manifest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, leaf string, place long"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = (row[0], row[3], row[2], row[4], text)
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root of ``nodes`` and for each the siblings to its left and right, level by level."""
    paths, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for a in range(0, len(nodes), 16):
            run = nodes[a:a + 16]
            for k, members in enumerate(groups[a:a + 16]):
                for i in members:
                    paths[i].append((run[:k], run[k + 1:]))
        groups = [sum(groups[a:a + 16], []) for a in range(0, len(nodes), 16)]
        nodes = [digest(*nodes[a:a + 16]) for a in range(0, len(nodes), 16)]
    return nodes[0], paths


def plain_proofs(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row[3], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    found, roots = [], []
    for source in sources:
        own = sorted((r[0], leaf(r, r[1]), r) for r in by_source[source])
        root, paths = tree([digests for _, digests, _ in own])
        roots.append(root)
        found.append([(r, d, p) for (_, d, r), p in zip(own, paths)])
    top, above = tree(roots)
    out = []
    for members, subroot, upper in zip(found, roots, above):
        for row, own, path in members:
            text = row[1]
            if zlib.crc32(str(row[0]).encode()) % 5 == 0 and text is not None:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = leaf(row, text)
            for left, right in path + upper:
                folded = digest(*left, folded, *right)
            proof = digest(*(d for left, right in path + upper for d in left + right))
            out.append((row[0], own, subroot, top, proof, folded, folded == top))
    return sorted(out)


@pytest.mark.parametrize("block_levels", [1, 3])
@pytest.mark.parametrize("sizes", [{"a": 700, None: 17, "é": 16, "b": 1, "": 2}, {"a": 1}, {None: 40},
                                   {f"s{i}": 1 + i % 2 for i in range(300)}])
def test_proofs_equal_plain_tree(spark, sizes, block_levels):
    rows, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            i += 1
            text = [None, "", "Üben Sie HEUTE", "plain text"][i * 7 % 4]
            rows.append((i * 37 % 10_007, text, None if i % 3 else "de", source, i if i % 5 else None, "x", 0))
    rows.append(rows[0])  # a repeated row
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0,
                     manifest.leaf_digest(manifest.lower_ascii("text")))
    proved = manifest.prove(manifest.build_manifest(docs, changed, block_levels), keep_proofs=True)
    got = proved.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified", "proof").collect()
    assert sorted(tuple(r)[:7] for r in got) == plain_proofs(rows)
    assert all(digest(r["proof"]) == r["proof_sha256"] for r in got)


def test_null_ids_and_empty_tables(spark):
    rows = [(None, "one", "en", "a", 3, "x", 0), (None, None, None, None, None, "x", 0)]
    built = manifest.build_manifest(spark.createDataFrame(rows, DOCS))
    assert [r["verified"] for r in manifest.prove(built).collect()] == [True, True]
    empty = manifest.build_manifest(spark.createDataFrame([], DOCS))
    assert empty.root is None and manifest.prove(empty).count() == 0
