"""Groups of documents that share most of their word sequences, by T-occurrence search.

A document is the set of its distinct five-word shingles. Two are linked when at
least four fifths of their united sets are common to both.

* Documents with equal sets form one class and are compared once.
* Linked sets share some of their rarest quarter of shingles, under any order that
  is the same for all. Shingles are ordered by how full their hash bucket is,
  counted over all documents, so boilerplate comes last. A class that shares too
  few of its rare shingles has no link.
* The others are dealt into blocks of bounded size, likely partners together. A
  class is searched for in each block that shares enough of its rare shingles.
* A search is a T-occurrence problem: which members stand in at least T of the
  inverted lists of a set's shingles? DivideSkip sets the longest lists apart,
  merges the others on a heap, skipping members that cannot occur often enough,
  and probes the long lists by binary search for those that remain.
* Members that links within a block have joined already are not probed again.

Null, empty and blank texts have an empty set and are linked with nothing. A text
with fewer than five words has one shingle, its word sequence. Each row is judged
by its own text, also if its id repeats; a row without an id takes the group of its
text. Empty tables give empty results; further columns are ignored.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalytics.llm import text as T
from medalytics.operators.graph import edge_components
from medalytics.session import new_run_dir

SIMILARITY = 80  # per cent of the union
#: One in so many shingles is posted beyond the fewest that find a link; linked sets
#: then share at least as many, and chance matches drop out.
SPARE = 20
BUCKET_BITS = 18
SLOTS = 64  # parts in which bucket counts are added up
BLOCK_SHINGLES = 1_000_000
#: Cost of a binary probe against a step of the merge, for dividing the lists.
PROBE_COST = 0.01
CLASS = ["n_shingles", "s0", "s1"]


def _saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and go on from the written copy."""
    path = new_run_dir(df.sparkSession, f"ngram-join-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _least_common(n):
    """The shingles that a set of ``n`` has in common with any linked set, at least."""
    return (SIMILARITY * n + 99) // 100


def _posted(n):
    """How many of its rarest shingles a set of ``n`` posts.

    With ``k`` shingles in common, the first of them are among the ``n - k`` rarest
    and as many more, so this leaves ``1 + n // SPARE`` common ones at least.
    """
    return n - _least_common(n) + 1 + n // SPARE


#: True of a set that shares as many posted shingles (``count``) as it does with any linked set.
LINKABLE = f"count >= 1 + ({SIMILARITY} * n_shingles + 99) div 100 div {SPARE}"


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in T.slices(batches):
        w = T.words(*T.flat(batch.column("text")))
        yield batch, *T.shingles(w.doc, w.hash, batch.num_rows)


def _bucket(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """Shingles of all documents in each hash bucket."""
    def count(batches):
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for _, _, keys in _shingle_sets(batches):
            total += np.bincount(_bucket(keys), minlength=len(total))
        yield pa.record_batch({"slot": pa.array(range(SLOTS), pa.int32()),
                               "counts": pa.array([c.tobytes() for c in np.split(total, SLOTS)])})

    def add(batches):
        totals = {}
        for batch in batches:
            for slot, counts in zip(batch.column("slot").to_pylist(), batch.column("counts").to_pylist()):
                totals[slot] = totals.get(slot, 0) + np.frombuffer(counts, np.int64)
        yield pa.record_batch({"slot": pa.array(totals, pa.int32()),
                               "counts": pa.array([c.tobytes() for c in totals.values()], pa.binary())})

    kind = "slot int, counts binary"
    parts = docs.select("text").mapInArrow(count, kind).repartition("slot").mapInArrow(add, kind).collect()
    found = {r["slot"]: np.frombuffer(r["counts"], np.int64) for r in parts}
    empty = np.zeros((1 << BUCKET_BITS) // SLOTS, np.int64)
    return np.concatenate([found.get(slot, empty) for slot in range(SLOTS)])


def _identity(owner: np.ndarray, keys: np.ndarray, n: int) -> dict[str, pa.Array]:
    """Size and two sums that are equal for equal sets."""
    sizes = np.bincount(owner, minlength=n)
    filled = np.flatnonzero(sizes)
    sums = np.zeros((2, n), np.uint64)
    if len(filled):
        first = np.concatenate([[0], np.cumsum(sizes)[:-1]])[filled]
        sums[0, filled] = np.add.reduceat(T.mix(keys), first)
        sums[1, filled] = np.add.reduceat(T.mix(~keys), first)
    return {"n_shingles": pa.array(sizes, pa.int64()), "s0": pa.array(sums[0].view(np.int64)),
            "s1": pa.array(sums[1].view(np.int64))}


def _lists(owner: np.ndarray, keys: np.ndarray, n: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()),
                                    pa.array(keys.view(np.int64)))


def _with_rare(batches: Iterator[pa.RecordBatch], counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch, owner, keys in _shingle_sets(batches):
        n = batch.num_rows
        order = np.lexsort((keys, counts[_bucket(keys)], owner))
        sizes = np.bincount(owner, minlength=n)
        rank = np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner]
        rare = order[rank < _posted(sizes)[owner]]
        yield pa.record_batch({"doc_id": batch.column("doc_id"), **_identity(owner, keys, n),
                               "rare": _lists(owner[rare], keys[rare], n)})


def _with_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, owner, keys in _shingle_sets(batches):
        yield pa.record_batch({**_identity(owner, keys, batch.num_rows),
                               "shingles": _lists(owner, keys, batch.num_rows)})


def _frequent(members: list[int], starts: list[int], ends: list[int], least: int) -> Iterator[tuple[int, int]]:
    """(member, lists it stands in) of all members in at least ``least`` of the sorted lists.

    The lists are the stretches ``starts:ends`` of ``members``, merged on a heap.
    """
    heap = [(members[a], a, b) for a, b in zip(starts, ends) if a < b]
    heapify(heap)
    while len(heap) >= least:
        member, taken = heap[0][0], []
        while heap and heap[0][0] == member:
            taken.append(heappop(heap))
        if len(taken) >= least:
            yield member, len(taken)
            following = member + 1
        else:  # members before the next head stand in fewer lists than needed
            while len(taken) < least - 1:
                taken.append(heappop(heap))
            following = heap[0][0]
        for _, a, b in taken:
            a = bisect_left(members, following, a, b)
            if a < b:
                heappush(heap, (members[a], a, b))


class _Groups:
    """Disjoint groups of numbers."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def of(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, i: int, j: int) -> None:
        self.parent[self.of(i)] = self.of(j)


def linked(sets: list[np.ndarray], n_members: int) -> list[tuple[int, int]]:
    """Links that join all similar sets, by number, as far as one of each pair is a member.

    The first ``n_members`` sets are indexed. The others are searched for among
    them or, if there are none, each member among those before it.
    """
    sizes = [len(s) for s in sets]
    keys = np.concatenate(sets[:n_members])
    member = np.repeat(np.arange(n_members), sizes[:n_members])
    words, key = np.unique(keys, return_inverse=True)
    places = np.sort(key * n_members + member)  # list by list, members in order
    members = (places % n_members).tolist()
    groups, links = _Groups(len(sets)), []
    for q in range(n_members if n_members < len(sets) else 0, len(sets)):
        at = np.minimum(np.searchsorted(words, sets[q]), len(words) - 1)
        lists = at[words[at] == sets[q]]
        starts = np.searchsorted(places, lists * n_members)
        ends = np.searchsorted(places, lists * n_members + min(q, n_members))
        lists, starts, ends = (x[starts < ends] for x in (lists, starts, ends))
        least = _least_common(sizes[q])
        if len(lists) < least:
            continue
        order = np.argsort(ends - starts, kind="stable")
        longest = int((ends - starts)[order[-1]])
        long = min(least - 1, int(least / (PROBE_COST * math.log2(longest + 1) + 1)))
        short, probed = order[:len(order) - long], lists[order[len(order) - long:]] * n_members
        for other, common in _frequent(members, starts[short].tolist(), ends[short].tolist(), least - long):
            needed = -(-SIMILARITY * (sizes[q] + sizes[other]) // (100 + SIMILARITY))
            if common + long < needed or sizes[other] < needed or groups.of(q) == groups.of(other):
                continue
            found = np.minimum(np.searchsorted(places, probed + other), len(places) - 1)
            if common + np.count_nonzero(places[found] == probed + other) >= needed:
                groups.join(q, other)
                links.append((q, other))
    return links


def _search(table: pa.Table) -> pa.Table:
    """Links between the sets of two blocks, or within one."""
    table = table.sort_by([("searches", "ascending"), ("class", "ascending")])
    names = table["class"].to_pylist()
    n_members = len(names) - sum(table["searches"].to_pylist())
    column = table["shingles"].combine_chunks()
    flat, at = column.values.to_numpy().view(np.uint64), column.offsets.to_numpy()
    sets = [flat[a:b] for a, b in zip(at[:-1], at[1:])]
    links = linked(sets, n_members) if n_members else []
    return pa.table({"_a": pa.array([max(names[i], names[j]) for i, j in links], pa.int64()),
                     "_b": pa.array([min(names[i], names[j]) for i, j in links], pa.int64())})


def _blocks(posts: DataFrame) -> DataFrame:
    """(class, block): classes that share rare shingles lie together, up to a bounded size."""
    leaders = posts.groupBy("key").agg(F.min("class").alias("leader"))
    homes = (posts.join(leaders, "key").groupBy("class", "n_shingles", "leader").count()
             .groupBy("class", "n_shingles").agg(F.max_by("leader", F.struct("count", -F.col("leader"))).alias("leader")))
    sizes = homes.groupBy("leader").agg(F.sum("n_shingles").alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    parts = F.ceil(F.col("size") / BLOCK_SHINGLES)  # a leader that very many follow gets several blocks
    block = F.struct(F.pmod(F.xxhash64("leader"), F.lit(total // BLOCK_SHINGLES + 1)).alias("bucket"),
                     F.pmod(F.xxhash64("class"), parts).alias("part"))
    return homes.join(sizes, "leader").select("class", block.alias("block"))


def _tasks(posts: DataFrame) -> DataFrame:
    """(low, high, class, searches): the classes to compare for each pair of blocks."""
    placed = posts.join(_saved(_blocks(posts), "blocks"), "class")
    # How many classes of a block post a key matters only for the class's own block.
    lists = placed.groupBy("key", F.col("block").alias("other")).agg(F.count(F.lit(1)).alias("posts"))
    return (placed.join(lists, "key").where((F.col("block") != F.col("other")) | (F.col("posts") > 1))
            .groupBy("class", "n_shingles", "block", "other").count().where(LINKABLE)
            .select(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "class",
                    (F.col("block") > F.col("other")).alias("searches")).distinct())


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links.
    """
    counts = bucket_counts(docs)

    def scan(batches):
        return _with_rare(batches, counts)

    signed = _saved(docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_shingles long, s0 long, s1 long, rare array<long>"), "signed")
    classes = _saved(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*CLASS)
                     .agg(F.min("doc_id").alias("first_id"))
                     .withColumn("class", F.monotonically_increasing_id()), "classes")
    posts = (signed.join(classes.withColumnRenamed("first_id", "doc_id"), ["doc_id", *CLASS])
             .select("class", F.explode("rare").alias("key")))
    shared = posts.groupBy("key").count().where("count > 1").select("key")
    posts = _saved(posts.join(shared, "key"), "posts")
    sizes = classes.select("class", "n_shingles")
    able = posts.groupBy("class").count().join(sizes, "class").where(LINKABLE).drop("count")
    tasks = _saved(_tasks(_saved(posts.join(able, "class"), "able")), "tasks")
    wanted = classes.join(tasks.select("class").distinct(), "class", "left_semi")
    sets = (docs.select("doc_id", "text").join(wanted.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
            .mapInArrow(_with_all, "n_shingles long, s0 long, s1 long, shingles array<long>")
            .join(wanted, CLASS).dropDuplicates(["class"]).select("class", "shingles"))
    links = tasks.join(_saved(sets, "sets"), "class").groupBy("low", "high").applyInArrow(_search, "_a long, _b long")
    groups = edge_components(links).toDF("class", "group")
    grouped = classes.select("class", "first_id", *CLASS).join(groups, "class", "left").withColumn(
        "group", F.coalesce("group", "class"))
    first = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    of_class = grouped.join(first, "group").select(*CLASS, "component_id")
    return signed.select("doc_id", *CLASS).join(of_class, CLASS, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
