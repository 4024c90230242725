"""Packing documents into training sequences with little empty space.

Documents are tokenised and cut into pieces no longer than a sequence. The
packing itself needs only how many pieces there are of each length, a table
whose size is the sequence length whatever the corpus. Bins are planned by
minimum slack: the longest piece left opens a bin, a bitset subset-sum over
the lengths left finds the fullest combination with it, and the same
combination is repeated for as long as its lengths last. Pieces then look up
their place by their rank among the pieces of their length, which Spark
computes bucket by bucket, so no length is ever gathered in one task.

Null and empty texts consist of the end token alone. Rows that repeat a
document id are packed like any others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medalytics.llm import text as T
from medalytics.llm.bpe import default_folder, encoder
from medalytics.session import new_run_dir

SEQUENCE = 1024
END_TOKEN = 2
TOKENIZER = "byte_bpe_50k"
#: Pieces ranked together; their number of buckets grows with the corpus.
BUCKET_ROWS = 50_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _cut(batches: Iterator[pa.RecordBatch], folder: str, name: str, size: int, end: int) -> Iterator[pa.RecordBatch]:
    encode = encoder(folder, name).encode_special
    last = np.array([end], "<u4").tobytes()
    for batch in T.slices(batches):
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            ids = encode(text) + last
            n = len(ids) // 4
            cuts = [0, *range((n - 1) % size + 1, n + 1, size)]
            rows += [(doc_id, i, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                     for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        names = ("doc_id", "piece", "start", "length", "ids_crc32")
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        yield pa.record_batch({c: pa.array(v, k) for c, k, v in zip(names, kinds, zip(*rows))})


def cut_documents(docs: DataFrame, size: int = SEQUENCE, tokenizer: str = TOKENIZER,
                  end_token: int = END_TOKEN, folder: str | None = None) -> DataFrame:
    """Pieces of at most ``size`` tokens; only a document's first piece may be shorter."""
    run = partial(_cut, folder=folder or default_folder(), name=tokenizer, size=size, end=end_token)
    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """Lengths, with how often each, that fill ``room`` as far as ``counts`` allow.

    Bit ``i`` of ``reach`` says that some combination sums to ``i``; each step
    adds up to a power of two pieces of one length. Of equally full
    combinations the one with longer pieces is taken.
    """
    reach, steps = 1, []
    full = (1 << room + 1) - 1
    for length in sorted(x for x in counts if x <= room and counts[x]):
        left, take = min(counts[length], room // length), 1
        while left:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= reach << length * take & full
            left, take = left - take, take * 2
    total, chosen = reach.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        # Take the pieces where what they leave could be reached without them.
        if total >= length * take and before >> total - length * take & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def plan_bins(counts: dict[int, int], size: int = SEQUENCE) -> list[tuple[dict[int, int], int]]:
    """Combinations of lengths, with how many bins are filled by each."""
    left, bins = {k: n for k, n in counts.items() if n}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        combination = fullest(left, size - longest)
        left[longest] += 1
        combination[longest] = combination.get(longest, 0) + 1
        times = min(left[k] // n for k, n in combination.items())
        bins.append((combination, times))
        for k, n in combination.items():
            left[k] -= n * times
            if not left[k]:
                del left[k]
    return bins


def _places(bins: list[tuple[dict[int, int], int]]) -> dict[int, np.ndarray]:
    """Per length: first rank, first sequence, pieces per bin and their first offset."""
    places: dict[int, list] = {}
    used: dict[int, int] = {}
    sequence = 0
    for combination, times in bins:
        offset = 0
        for length, n in sorted(combination.items(), reverse=True):
            places.setdefault(length, []).append((used.get(length, 0), sequence, n, offset))
            used[length] = used.get(length, 0) + n * times
            offset += n * length
        sequence += times
    return {k: np.array(v).T for k, v in places.items()}


def _assign(batches: Iterator[pa.RecordBatch], places: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
        sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
        for k in np.unique(length):
            own = length == k
            first, start, n, at = places[int(k)]
            i = np.searchsorted(first, rank[own], "right") - 1
            turn = rank[own] - first[i]
            sequence[own] = start[i] + turn // n[i]
            offset[own] = at[i] + turn % n[i] * k
        columns = {c: batch.column(c) for c in batch.schema.names if c != "rank"}
        yield pa.record_batch({**columns, "sequence_id": pa.array(sequence), "offset": pa.array(offset)})


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Add to every piece the sequence it goes to and its offset there."""
    spark = pieces.sparkSession
    path = new_run_dir(spark, "packing")
    pieces.write.parquet(path)  # tokenised once, read for the counts and the ranks
    pieces = spark.read.parquet(path)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most size rows
    buckets = sum(counts.values()) // BUCKET_ROWS + 1
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (pieces.groupBy("length", "bucket").count()
              .select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    own = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (pieces.withColumn("own", F.row_number().over(own) - 1).join(firsts, ["length", "bucket"])
              .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("own")).alias("rank")))
    return ranked.mapInArrow(partial(_assign, places=_places(plan_bins(counts, size))),
                             PIECES + ", sequence_id long, offset long")
