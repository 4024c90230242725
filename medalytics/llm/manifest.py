"""A Merkle manifest of a document table, with a proof for every document.

Every document is a leaf: the SHA-256 of its columns. The leaves of one source
form a tree in the order of their ids, sixteen nodes to a parent, and the roots
of the sources form the top tree, whose root stands for the whole table. Digests
are lowercase hex text, and a node is the digest of its children's digests.

* Leaves are sorted by range and numbered from the row counts of each task, so a
  source may hold any share of the rows. Each level is one grouping by parent.
* Proofs are made as one multiproof for each block of up to 4096 leaves. What a
  block cannot derive from its own leaves, the siblings on the way from the block
  to the top, is listed by coordinates and fetched once. The block then derives
  the nodes that its leaves share and expands the proof of each leaf in place.
* A proof is the siblings of the leaf and of each node above it, level by level,
  left to right. Folding a leaf with its proof gives the root, or another value
  if the document was changed.

Null columns count as ``-``, others as their length in bytes, a colon and the
value, so a null and an empty text differ. A null source is a source of its own
and comes first. Rows with one id are ordered by their digests; equal rows are
equal leaves. A source with one document has that leaf as its root. An empty
table has no root and no proofs. Further columns are not part of the manifest.
"""

from __future__ import annotations

import string
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medalytics.session import new_run_dir

BITS = 4  # children of a node, as a power of two
FANOUT = 1 << BITS
BLOCK_LEVELS = 3  # levels that one block of leaves derives by itself, unless set otherwise
DIGEST = 64  # hex digits
TOP = ""  # name of the top tree; those of the sources are never empty


class Manifest(NamedTuple):
    """``leaves``: (tree, place, width, doc_id, leaf, claimed); ``nodes``: (tree, level, place,
    width, digest) above the blocks and of the top tree; ``roots``: the place of each source
    in the top tree; ``block_levels``: the levels inside a
    block; ``height``: the levels of the top tree below its root; ``root``: the
    digest of the table, None if it is empty."""

    leaves: DataFrame
    nodes: DataFrame
    roots: DataFrame
    block_levels: int
    height: int
    root: str | None


def _saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and go on from the written copy."""
    path = new_run_dir(df.sparkSession, f"manifest-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def leaf_digest(text: str | Column = "text") -> Column:
    """The digest of a document; ``text`` may stand for a changed text."""
    def field(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    text = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.concat(*(field(F.col(c)) for c in ("doc_id", "source", "lang", "n_chars")), field(text)), 256)


def lower_ascii(text: str) -> Column:
    """A text with A-Z in lower case and all other letters as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add the place of each row in its tree and the tree's number of rows (``width``)."""
    ordered = _saved(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                     .withColumn("_row", F.monotonically_increasing_id()), "ordered")
    task = F.shiftright("_row", 33)  # the upper bits of the id name the task that wrote the row
    runs = ordered.groupBy("tree", task.alias("_task")).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    tree = Window.partitionBy("tree")
    before = F.sum("_n").over(tree.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "_task", "_first", F.coalesce(before, F.lit(0)).alias("_before"),
                       F.sum("_n").over(tree).alias("width"))
    return (ordered.withColumn("_task", task).join(runs, ["tree", "_task"])
            .select(*rows.columns, (F.col("_row") - F.col("_first") + F.col("_before")).alias("place"), "width"))


def _grown(leaves: DataFrame) -> list[DataFrame]:
    """All levels above ``leaves``, each (tree, level, place, width, digest) of its nodes."""
    rows = leaves.select("tree", F.lit(0).alias("level"), "place", "width", "digest")
    levels, widest = [rows], leaves.agg(F.max("width")).first()[0] or 0
    while widest > 1:
        children = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda c: c["digest"])
        rows = _saved(rows.where("width > 1")
                      .groupBy("tree", (F.col("level") + 1).alias("level"), F.shiftright("place", BITS).alias("place"),
                               F.shiftright(F.col("width") + (FANOUT - 1), BITS).alias("width"))
                      .agg(F.sha2(F.concat_ws("", children), 256).alias("digest")), "level")
        levels.append(rows)
        widest = (widest + FANOUT - 1) >> BITS
    return levels


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def build_manifest(docs: DataFrame, claimed: Column | None = None,
                   block_levels: int = BLOCK_LEVELS) -> Manifest:
    """Digest all documents up to one root.

    ``claimed`` may give another digest for a document, which does not enter the
    tree but is what ``prove`` folds in place of the document's own.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("-"))
    leaves = _saved(docs.select("doc_id", tree.alias("tree"), leaf_digest().alias("leaf"),
                                (F.lit(None).cast("string") if claimed is None else claimed).alias("claimed")), "leaves")
    leaves = _numbered(leaves, ["doc_id", "leaf"])
    levels = _grown(leaves.withColumnRenamed("leaf", "digest"))
    roots = _union(levels).where("width = 1")
    roots = _numbered(roots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("source_tree"), "digest"), ["source_tree"])
    top = _grown(roots)
    root = _union(top).where("width = 1").select("digest").first()
    return Manifest(leaves, _union(levels[block_levels:] + top), roots, block_levels, len(top) - 1,
                    root and root["digest"])


def _siblings(rows: DataFrame, level: int, levels: int) -> DataFrame:
    """The coordinates of all siblings from ``place`` at ``level`` upwards, for every row.

    ``width`` is that of the level. ``after`` tells siblings to the right.
    """
    steps = F.explode(F.sequence(F.lit(0), F.lit(levels)))
    up = rows.withColumn("_step", steps).withColumn("_own", F.expr(f"shiftright(place, {BITS} * _step)"))
    up = up.withColumn("_last", F.expr(f"shiftright(width - 1, {BITS} * _step)")).where("_last > 0")
    first = F.col("_own") - F.col("_own") % FANOUT
    others = F.sequence(first, F.least(first + (FANOUT - 1), F.col("_last")))
    return (up.withColumn("_place", F.explode(others)).where("_place != _own")
            .select("block_tree", "block", "tree", (F.col("_step") + level).alias("level"),
                    F.col("_place").alias("place"), (F.col("_place") > F.col("_own")).alias("after")))


def multiproofs(manifest: Manifest) -> DataFrame:
    """(tree, block, top, level, place, after, digest): what each block of leaves lacks.

    ``top`` tells nodes of the top tree from those of the block's own source.
    """
    levels, inner = 64 // BITS - 1, manifest.block_levels
    blocks = manifest.leaves.select(
        F.col("tree").alias("block_tree"), F.shiftright("place", BITS * inner).alias("block"), "tree",
        F.shiftright(F.col("width") - 1, BITS * inner).alias("last")).distinct()
    inside = _siblings(blocks.select("block_tree", "block", "tree", F.col("block").alias("place"),
                                     (F.col("last") + 1).alias("width")), inner, levels)
    above = manifest.roots.select(F.col("source_tree").alias("block_tree"), "tree", "place", "width")
    above = _siblings(blocks.select("block_tree", "block").join(above, "block_tree"), 0, levels)
    return (inside.unionByName(above).join(manifest.nodes.drop("width"), ["tree", "level", "place"])
            .select(F.col("block_tree").alias("tree"), "block", (F.col("tree") == TOP).alias("top"), "level", "place",
                    "after", "digest"))


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _expand(leaves: pa.Table, fetched: pa.Table, block_levels: int, height: int, root: str,
            keep_proofs: bool) -> pa.Table:
    """The proofs of one block of leaves from the nodes that it lacks."""
    leaves = leaves.sort_by("place")
    own, width = leaves["leaf"].to_pylist(), leaves["width"][0].as_py()
    runs = []  # joined digests of each run of siblings, level by level
    nodes = own
    while width > 1 and len(runs) < block_levels:
        runs.append(["".join(nodes[i:i + FANOUT]) for i in range(0, len(nodes), FANOUT)])
        nodes = [_digest(run) for run in runs[-1]]
        width = (width + FANOUT - 1) >> BITS
    rest = {}  # [left, right] siblings from the block to the top; a node can be alone in its run
    while width > 1:
        rest[False, block_levels + len(rest)] = ["", ""]
        width = (width + FANOUT - 1) >> BITS
    rest |= {(True, level): ["", ""] for level in range(height)}
    for row in fetched.sort_by("place").to_pylist():
        rest[row["top"], row["level"]][row["after"]] += row["digest"]

    def fold(digest: str, top: bool) -> str:
        for (is_top, _), (left, right) in rest.items():
            if is_top == top:
                digest = _digest(left + digest + right)
        return digest

    def around(level: int, i: int) -> tuple[str, str]:
        run, at = runs[level][i >> BITS], DIGEST * (i % FANOUT)
        return run[:at], run[at + DIGEST:]

    subroot = fold(nodes[0], False)
    folded = [fold(subroot, True)] * len(own)
    for i, (digest, claimed) in enumerate(zip(own, leaves["claimed"].to_pylist())):
        if claimed is not None and claimed != digest:
            for level in range(len(runs)):
                left, right = around(level, i >> BITS * level)
                claimed = _digest(left + claimed + right)
            folded[i] = fold(fold(claimed, False), True)

    proofs = ["".join(left + right for left, right in rest.values())]  # shared by all nodes of a level
    for level in reversed(range(len(runs))):
        count = len(own) if not level else len(runs[level - 1])
        proofs = ["".join(around(level, i)) + proofs[i >> BITS] for i in range(count)]
    return pa.table({"doc_id": leaves["doc_id"], "leaf": leaves["leaf"],
                     "subroot": pa.array([subroot] * len(own)), "proof_sha256": pa.array(map(_digest, proofs), pa.string()),
                     "folded_root": pa.array(folded), "verified": pa.array([f == root for f in folded]),
                     **({"proof": pa.array(proofs)} if keep_proofs else {})})


def prove(manifest: Manifest, keep_proofs: bool = False) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) of every document.

    ``keep_proofs`` adds the proofs themselves, joined digests, as ``proof``.
    """
    inner, height, root = manifest.block_levels, manifest.height, manifest.root or ""

    def expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
        return _expand(leaves, fetched, inner, height, root, keep_proofs)

    doc_id = dict(manifest.leaves.dtypes)["doc_id"]
    schema = (f"doc_id {doc_id}, leaf string, subroot string, proof_sha256 string, folded_root string, verified boolean"
              + (", proof string" if keep_proofs else ""))
    leaves = manifest.leaves.withColumn("block", F.shiftright("place", BITS * inner))
    proved = (leaves.groupBy("tree", "block").cogroup(multiproofs(manifest).groupBy("tree", "block"))
              .applyInArrow(expand, schema))
    return proved.withColumn("root", F.lit(root))
