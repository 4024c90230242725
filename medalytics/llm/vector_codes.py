"""Short codes for vectors: the nearest codebook entry of each of eight parts.

Components become integers, ``floor(4096 * x)``, and every vector is cut into
eight equal parts with a codebook of sixteen entries each. A codebook is
refined in rounds: parts go to their nearest entry, entries move to the mean of
their parts.

* A round does not look at vectors but at the distinct parts with their number
  of occurrences, counted once and stored in order. Parts in order form a
  trie: those with the same first components stand together.
* The trie is walked depth first. A node holds its distances to all entries,
  summed over the components so far, and hands them to its children, so a
  common beginning is compared with the codebook once. Leaves take the nearest
  entry and add their components to it, times their occurrences.
* A round sends one row per part position and entry to the driver.

Vectors that are null, or hold a null, NaN or infinite component, are dropped,
as are vectors of another length than most have (the longest such length, on
ties). That length must be a multiple of the number of parts. Components beyond
32,768 are held there, so that squared distances fit 64 bits. With fewer vectors
than entries, codebooks are as short as the vectors are few. Repeated ids and
rows are all kept; equal first ids are taken in the order of their vectors. An
empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalytics.session import new_run_dir

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
LARGEST = 2**27
#: Subtrees of a node that are walked together.
ABREAST = 4096


def _saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and go on from the written copy."""
    path = new_run_dir(df.sparkSession, f"vector-codes-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, whole): usable vectors with integer components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", "label", "embedding").where(F.col("embedding").isNotNull() & finite)
    lengths = usable.groupBy(F.size("embedding").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).select("length").first()
    if usual is not None and usual["length"] % PARTS:
        raise ValueError(f"vectors of length {usual['length']} cannot be cut into {PARTS} equal parts")

    def whole(x):
        return F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")

    return (usable.where(F.size("embedding") == (usual["length"] if usual else 0))
            .select("vec_id", "label", F.transform("embedding", whole).alias("whole")))


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance; ties go to the first entry.

    ``parts`` should be in lexicographic order, so that equal beginnings meet.
    """
    n, width = parts.shape
    opens = np.ones((n, width), bool)  # the row begins a new node at this depth
    opens[1:] = np.logical_or.accumulate(parts[1:] != parts[:-1], axis=1)
    entry, error = np.zeros(n, np.int64), np.zeros(n, np.int64)
    leaf = np.append(np.flatnonzero(opens[:, -1]), n) if width else np.array([0, n])
    # A frame is (depth, first row of each node, row after the last, distances of each node).
    stack = [(0, np.zeros(1, np.int64), n, np.zeros((1, len(entries)), np.int64))] if n else []
    while stack:
        depth, at, end, sums = stack.pop()
        if depth == width:
            entry[at], error[at] = sums.argmin(axis=1), sums.min(axis=1)
            continue
        child = at[0] + np.flatnonzero(opens[at[0]:end, depth])
        parent = np.searchsorted(at, child, "right") - 1
        below = sums[parent] + (parts[child, depth, None] - entries[:, depth]) ** 2
        cuts = range(0, len(child), ABREAST)
        stack += [(depth + 1, child[i:i + ABREAST], child[i + ABREAST] if i + ABREAST < len(child) else end,
                   below[i:i + ABREAST]) for i in reversed(cuts)]
    same = np.repeat(leaf[:-1], np.diff(leaf))
    return entry[same], error[same]


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return flat.reshape(len(column), len(flat) // max(len(column), 1))


def _round(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(place, entry, n, s0, s1, ...): occurrences and sums of the parts of each entry."""
    totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
    for batch in batches:
        place, n = batch.column("place").to_numpy(), batch.column("n").to_numpy()
        parts = _matrix(batch.column("part"))
        cuts = [0, *(np.flatnonzero(np.diff(place)) + 1), len(place)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a < b:
                entry, _ = nearest(parts[a:b], books[place[a]])
                rows = np.column_stack([np.ones(b - a, np.int64), parts[a:b]]) * n[a:b, None]
                np.add.at(totals[place[a]], entry, rows)
    place, entry = np.nonzero(totals[:, :, 0])
    sums = totals[place, entry]
    yield pa.record_batch({"place": pa.array(place, pa.int32()), "entry": pa.array(entry, pa.int32()),
                           **{name: pa.array(sums[:, i]) for i, name in enumerate(_sum_names(books))}})


def _sum_names(books: np.ndarray) -> list[str]:
    return ["n", *(f"s{i}" for i in range(books.shape[2]))]


def fit_codebooks(whole: DataFrame) -> np.ndarray:
    """Codebooks as integers, indexed by part position, entry and component."""
    first = whole.orderBy("vec_id", "whole").select("whole").limit(ENTRIES).toArrow().column("whole")
    if not len(first):
        return np.zeros((PARTS, 0, 0), np.int64)
    books = np.stack(np.split(_matrix(first.combine_chunks()), PARTS, axis=1))
    width = books.shape[2]
    pieces = F.array(*(F.slice("whole", 1 + i * width, width) for i in range(PARTS)))
    parts = _saved(whole.select(F.posexplode(pieces).alias("place", "part"))
                   .groupBy("place", "part").agg(F.count(F.lit(1)).alias("n"))
                   .sortWithinPartitions("place", "part"), "parts")
    names = _sum_names(books)
    for _ in range(ROUNDS):
        def assign(batches, books=books):
            return _round(batches, books)
        sums = (parts.mapInArrow(assign, "place int, entry int, " + ", ".join(f"{c} long" for c in names))
                .groupBy("place", "entry").agg(*(F.sum(c).alias(c) for c in names)).toArrow())
        place, entry = sums["place"].to_numpy(), sums["entry"].to_numpy()
        n = sums["n"].to_numpy()
        books = books.copy()
        books[place, entry] = np.column_stack([sums[c].to_numpy() // n for c in names[1:]])
    return books


def encode(whole: DataFrame, books: np.ndarray) -> DataFrame:
    """(vec_id, label, code, error): two hex digits per part and the summed squared distance."""
    def run(batches):
        for batch in batches:
            rows = _matrix(batch.column("whole"))
            codes, error = np.zeros((len(rows), PARTS), np.uint8), np.zeros(len(rows), np.int64)
            for i, parts in enumerate(np.split(rows, PARTS, axis=1)):
                order = np.lexsort(parts.T[::-1]) if parts.shape[1] else np.arange(len(rows))
                entry, distance = nearest(parts[order], books[i])
                codes[order, i] = entry
                error[order] += distance
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "label": batch.column("label"),
                                   "code": pa.array([c.tobytes().hex() for c in codes], pa.string()),
                                   "error": pa.array(error)})
    kinds = dict(whole.dtypes)
    return whole.mapInArrow(run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")


def compress_vectors(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """The codes of all usable vectors, as written, and the codebooks they refer to."""
    whole = whole_vectors(vectors)
    books = fit_codebooks(whole)
    return _saved(encode(whole, books), "codes"), books


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``: the error summed over all rows of the same label, nulls together."""
    sums = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(sums, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")
