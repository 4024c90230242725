"""Groups of near-duplicate documents by an inverted join of MinHash signatures.

A document is the set of its distinct five-word shingles, and two documents
are linked when the sets overlap by at least three quarters of their union.

* Documents with equal sets form one class, so exact copies cost nothing more.
* Each class is posted under its signature's coordinate-value pairs. Two
  classes that agree in at least ``MATCHES`` of ``COORDINATES`` places share
  one of any ``COORDINATES - MATCHES + 1`` of them, so only that many are
  posted, rarest first. Pairs that occur once are skipped: a text without a
  near copy posts little or nothing, and a common passage fills no long list.
* Every class is first compared with the leader of a list it shares most
  lists with. What is linked by then needs no further comparison, so a large
  group of near copies is joined by one link each, not by all its pairs.
* Classes that have too few shingles in common with all others drop out. All
  pairs that share a list and are still apart are then counted, those with
  enough matches are confirmed on their full shingle sets, and links are
  closed to components.

A pair at the limit agrees in 36 of 48 places on average; fewer than 20 occur
about once in five million such pairs.

Null, empty and blank texts have an empty set and are linked with nothing.
A text with fewer than five words has one shingle, its word sequence. Rows
that repeat a document id are kept; if their texts differ, links found for one
hold for the id. Rows with a null id are judged by their text alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalytics.llm import text as T
from medalytics.operators.graph import edge_components
from medalytics.session import new_run_dir

COORDINATES = 48
MATCHES = 20
#: Steps by which a label follows links to smaller labels.
JUMPS = 3
SIMILARITY = 75  # per cent of the union

_rng = np.random.default_rng(75)
_TURN = _rng.integers(1, 2**63, COORDINATES, np.uint64) * np.uint64(2) + np.uint64(1)
_FLIP = _rng.integers(1, 2**63, COORDINATES, np.uint64)


def _saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and go on from the written copy."""
    path = new_run_dir(df.sparkSession, f"near-duplicates-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _shingle_sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = T.flat(batch.column("text"))
    w = T.words(data, offsets)
    return T.shingles(w.doc, w.hash, batch.num_rows)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in T.slices(batches):
        owner, keys = _shingle_sets(batch)
        n = batch.num_rows
        sizes = np.bincount(owner, minlength=n)
        filled = np.flatnonzero(sizes)
        first = np.concatenate([[0], np.cumsum(sizes)[:-1]])[filled]
        signature = np.zeros((n, COORDINATES), np.int32)
        sums = np.zeros((2, n), np.uint64)
        if len(filled):
            for k in range(COORDINATES):
                least = np.minimum.reduceat((keys ^ _FLIP[k]) * _TURN[k], first)
                signature[filled, k] = (least >> np.uint64(32)).astype(np.uint32).view(np.int32)
            for i in range(2):  # equal sets have equal sums
                sums[i, filled] = np.add.reduceat(T.mix(keys ^ _FLIP[i]), first)
        at = pa.array(np.arange(0, signature.size + 1, COORDINATES), pa.int32())
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()),
            "s0": pa.array(sums[0].view(np.int64)), "s1": pa.array(sums[1].view(np.int64)),
            "signature": pa.ListArray.from_arrays(at, pa.array(signature.ravel()))})


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in T.slices(batches):
        owner, keys = _shingle_sets(batch)
        at = np.searchsorted(owner, np.arange(batch.num_rows + 1))
        yield pa.record_batch({"rep": batch.column("doc_id"), "shingles": pa.ListArray.from_arrays(
            pa.array(at, pa.int32()), pa.array(keys.view(np.int64)))})


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, s0, s1, signature); s0 and s1 identify the shingle set."""
    return docs.select("doc_id", "text").mapInArrow(
        _sign, "doc_id long, n_shingles long, s0 long, s1 long, signature array<int>")


def _postings(classes: DataFrame) -> DataFrame:
    """(key, rep): the rarest coordinate-value pairs of each class, as many as needed."""
    pairs = classes.select("rep", F.posexplode("signature").alias("place", "value")).select(
        "rep", (F.shiftleft(F.col("place").cast("long"), 32) + F.col("value")).alias("key"))
    shared = pairs.groupBy("key").count().where("count > 1")
    ranked = (pairs.join(shared, "key").groupBy("rep")
              .agg(F.sort_array(F.collect_list(F.struct("count", "key"))).alias("keys")))
    # The pairs a class has alone come first and need no posting.
    post = F.col("size") - F.lit(MATCHES - 1)
    return (ranked.withColumn("size", F.size("keys")).where(post > 0)
            .select("rep", F.explode(F.slice("keys", F.lit(1), post)).alias("k"))
            .select("k.key", "rep"))


def _confirm(pairs: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) with enough equal coordinates and enough common shingles."""
    def side(table: DataFrame, column: str, name: str) -> DataFrame:
        return table.select(F.col("rep").alias(name), F.col(column).alias(f"{column}_{name}"))

    equal = F.size(F.filter(F.zip_with("signature_a", "signature_b", lambda x, y: x == y), lambda x: x))
    likely = (pairs.join(side(classes, "signature", "a"), "a").join(side(classes, "signature", "b"), "b")
              .where(equal >= MATCHES).select("a", "b"))
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - common
    return (likely.join(side(sets, "shingles", "a"), "a").join(side(sets, "shingles", "b"), "b")
            .where(100 * common >= SIMILARITY * union).select("a", "b"))


def _led_pairs(posts: DataFrame) -> DataFrame:
    """One pair for each class: itself and the leader it shares most lists with."""
    leaders = posts.groupBy("key").agg(F.min("rep").alias("leader"))
    return (posts.join(leaders, "key").where("rep != leader")
            .groupBy("rep", "leader").count().toDF("a", "b", "n")
            .groupBy("a").agg(F.max_by("b", F.struct("n", -F.col("b"))).alias("b")))


def _relabel(posts: DataFrame, found: DataFrame) -> DataFrame:
    """Give classes that links join the same, smaller label."""
    label = posts.select("rep", "label").distinct()
    lower = (found.join(label.toDF("a", "label_a"), "a").join(label.toDF("b", "label_b"), "b")
             .where("label_a != label_b")
             .groupBy(F.greatest("label_a", "label_b").alias("label"))
             .agg(F.min(F.least("label_a", "label_b")).alias("low")))
    lower = _saved(lower, "merges")
    for _ in range(JUMPS):
        lower = lower.join(lower.toDF("low", "lower"), "low", "left").select(
            "label", F.coalesce("lower", "low").alias("low"))
    return posts.join(lower, "label", "left").select("key", "rep", F.coalesce("low", "label").alias("label"))


def _mixed_lists(posts: DataFrame) -> DataFrame:
    """(key, largest): lists that hold several labels, and the one most classes have."""
    return (posts.groupBy("key", "label").agg(F.count(F.lit(1)).alias("own")).groupBy("key")
            .agg(F.max_by("label", F.struct("own", "label")).alias("largest"), F.count(F.lit(1)).alias("labels"))
            .where("labels > 1").select("key", "largest"))


def _linkable(posts: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """Postings in mixed lists of classes that can have a partner at all.

    A link needs three quarters of a set in the other one, so a class with
    fewer shingles that any other class has is compared no further. This keeps
    heavily edited copies of a much-copied text from being paired with each copy.
    """
    mixed = _saved(posts.join(_mixed_lists(posts).select("key"), "key"), "mixed")
    shingles = sets.join(mixed.select("rep").distinct(), "rep").select("rep", F.explode("shingles").alias("shingle"))
    common = shingles.groupBy("shingle").count().where("count > 1").select("shingle")
    found = shingles.join(common, "shingle").groupBy("rep").agg(F.count(F.lit(1)).alias("common"))
    able = found.join(classes.select("rep", "n_shingles"), "rep").where(100 * F.col("common") >= SIMILARITY * F.col("n_shingles"))
    return mixed.join(able, "rep").select("key", "rep", "label", "common", "n_shingles")


def _open_pairs(posts: DataFrame) -> DataFrame:
    """All pairs that share a list but no label yet.

    In each list only the classes outside its largest label are paired with
    the others, so the list of a large, already linked group stays linear.
    """
    mixed = posts.join(_mixed_lists(posts), "key")
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("key", *(F.col(c).alias(f"{c}_{name}") for c in ("rep", "label", "common", "n_shingles")))

    # Two sets share at most what the one with fewer common shingles has.
    most = F.least("common_x", "common_y")
    return (side(mixed.where("label != largest"), "x").join(side(mixed, "y"), "key")
            .where("label_x != label_y")
            .where(100 * most >= SIMILARITY * (F.col("n_shingles_x") + F.col("n_shingles_y") - most))
            .select(F.least("rep_x", "rep_y").alias("a"), F.greatest("rep_x", "rep_y").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links; the row that
    holds it is the one to keep.
    """
    signed = _saved(signatures(docs), "signatures")
    key = ["n_shingles", "s0", "s1"]
    classes = _saved(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*key)
                     .agg(F.min("doc_id").alias("rep"), F.first("signature").alias("signature")), "classes")
    posts = _saved(_postings(classes), "postings")
    wanted = posts.select("rep").distinct()
    sets = _saved(docs.select("doc_id", "text")
                  .join(wanted, docs["doc_id"] == wanted["rep"], "left_semi")
                  .mapInArrow(_sets, "rep long, shingles array<long>").dropDuplicates(["rep"]), "sets")
    posts = posts.withColumn("label", F.col("rep"))
    led = _saved(_confirm(_led_pairs(posts), classes, sets), "links")
    posts = _saved(_linkable(_saved(_relabel(posts, led), "labels"), classes, sets), "open")
    edges = led.unionByName(_confirm(_open_pairs(posts), classes, sets))
    groups = edge_components(edges.select(F.greatest("a", "b").alias("_a"), F.least("a", "b").alias("_b")))
    of_class = (classes.join(groups, classes["rep"] == groups["_a"], "left")
                .select(*key, F.coalesce("_b", "rep").alias("component_id")))
    return (signed.select("doc_id", *key).join(of_class, key, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, without all but one document of each group."""
    dropped = near_duplicate_groups(docs).where(~F.col("kept")).select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")
