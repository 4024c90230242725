"""An interpolated modified Kneser-Ney model of word sequences, counted in Spark.

Training texts are reduced to counted n-grams of word hashes inside each task
and gathered in shards by their context, the words before the last. Each
distinct n-gram then counts once for the shorter one without its first word,
which is gathered in the same way, down to single words. Every shard is written
to the shared folder as sorted arrays of 64-bit hashes with their counts. Workers
map these files into memory and look words up by binary search, so a worker needs
no more memory than the pages it touches, whatever the size of the model.

Words are compared without regard to ASCII case. Each text is followed by one
end token, also a null, empty or blank one, which has no other token. Known
words are those of the training texts; all others share the weight of one more
word. Without training texts all tokens have that one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalytics.llm import text as T
from medalytics.llm.arrays import ROWS, add_up, by_shard, mapped_array, packed, save_array, shard_of
from medalytics.session import new_run_dir

START, END = np.uint64(1), np.uint64(2)
#: Text behind one shard; the number of shards grows with the training texts.
SHARD_BYTES = 16_000_000
#: Words of the longest sequences that are counted.
ORDER = 3
#: Sequences that a task gathers before it counts and sends them.
BUFFERED_GRAMS = 2_000_000


class Level(NamedTuple):
    """Files of each shard for n-grams of one length, and discounts for counts 1, 2 and more."""

    grams: list[str]
    contexts: list[str]
    discounts: np.ndarray


class LanguageModel(NamedTuple):
    """Levels from word pairs upwards, single words, and totals."""

    levels: list[Level]
    singles: list[str]
    low_discounts: np.ndarray
    low_rest: float  # weight of the uniform part below the counts of single words
    tokens: int
    words: int
    kinds_of_pairs: int


def _tokens(batch: pa.RecordBatch, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Text index of every token, the end token included, and the ``order`` words up to it."""
    n = batch.num_rows
    w = T.words(*T.flat(batch.column("text")))
    ends = np.cumsum(np.bincount(w.doc, minlength=n))
    word = np.insert(np.maximum(w.hash, np.uint64(3)), ends, END)
    doc = np.insert(w.doc, ends, np.arange(n))
    place = np.arange(len(word)) - np.concatenate([[0], ends[:-1] + np.arange(1, n)])[doc]
    return doc, [np.where(place >= k, np.roll(word, k), START) for k in range(order - 1, -1, -1)]


def _pair_key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return T.mix(a + T.mix(b))


def _context(words: list[np.ndarray]) -> np.ndarray:
    """Hash of a word sequence; that of a single word is the word's own."""
    return reduce(_pair_key, words)


def _note(kind: str, value: bytes) -> pa.RecordBatch:
    return pa.record_batch({"shard": pa.array([-1], pa.int32()), "kind": [kind], "blob": pa.array([value], pa.binary())})


def _count_grams(batches: Iterator[pa.RecordBatch], shards: int, order: int) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def counted():
        words = [np.concatenate(x) for x in zip(*held)]
        return packed("grams", shards, *add_up([_context(words[:-1]), *words[1:]], np.ones(size, np.int64)))

    for batch in T.slices(batches):
        _, words = _tokens(batch, order)
        held.append(words)
        size += len(words[0])
        if size >= BUFFERED_GRAMS:
            yield counted()
            held, size = [], 0
    if held:
        yield counted()


def _counts_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def _write_level(batches: Iterator[pa.RecordBatch], folder: str, shards: int, n: int, top: bool) -> Iterator[pa.RecordBatch]:
    """Write the n-grams of one length and pass on those that are one word shorter.

    Columns are the context, all words but the first, below the top level how
    often the n-gram stands in the texts, and its count in the model.
    """
    for shard, columns in by_shard(batches, n + 1 if top else n + 2):
        if shard is None:
            yield _note(*columns)
            continue
        grams, counts = add_up(columns[:n], columns[-1].astype(np.int64))
        raw = counts if top else add_up(columns[:n], columns[n].astype(np.int64))[1]
        context, *words = grams
        at = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]]))
        table = np.stack([np.add.reduceat(x.astype(np.int64), at) for x in (
            counts, counts == 1, counts == 2, counts > 2, *([raw] if n == 2 else []))])
        key = _pair_key(context, words[-1])
        order = np.argsort(key)
        files = [save_array(folder, x) for x in (key[order], counts[order].astype(np.uint32), context[at],
                                                 table.astype(np.uint64 if n == 2 else np.uint32))]
        stats = [*_counts_of_counts(counts), raw.sum(), len(at), len(counts)]
        yield _note(str(n), ("\t".join([str(shard), *files, *map(str, stats)])).encode())
        if n == 2:
            yield packed("singles", shards, *add_up(words, np.ones(len(counts), np.int64)))
            continue
        # Nothing stands before a text, so sequences from its start keep their counts.
        kinds = np.where(words[0] == START, counts, 1)
        shorter = [_context(words[:-1]), *words[1:]]
        grams, kinds = add_up(shorter, kinds)
        yield packed("grams", shards, [*grams, add_up(shorter, raw)[1].astype(np.uint64)], kinds)


def _write_singles(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for shard, columns in by_shard(batches, 2):
        if shard is None:
            yield _note(*columns)
            continue
        (words,), seen = add_up([columns[0]], columns[1].astype(np.int64))
        stats = [*_counts_of_counts(seen), (seen == 1).sum(), (seen == 2).sum(), (seen > 2).sum()]
        name = save_array(folder, np.stack([words, seen.astype(np.uint64)]))
        yield _note("1", ("\t".join([str(shard), name, *map(str, stats)])).encode())


def _discounts(n: np.ndarray) -> np.ndarray:
    """The modified discounts from how many counts are 1, 2, 3 and 4."""
    n = n.astype(float)
    if not n[0] or not n[1]:
        return np.array([0.5, 0.5, 0.5])
    y = n[0] / (n[0] + 2 * n[1])
    found = [k - (k + 1) * y * n[k] / n[k - 1] if n[k - 1] else 0.5 * k for k in (1, 2, 3)]
    return np.clip(found, 0.05, [0.95, 1.95, 2.95])


def fit_model(docs: DataFrame, order: int = ORDER) -> LanguageModel:
    """Count sequences of up to ``order`` words (2 at least) and write the model to the shared folder."""
    if order < 2:
        raise ValueError("order must be at least 2")
    spark = docs.sparkSession
    folder = new_run_dir(spark, "language-model")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // SHARD_BYTES + 1
    rows = docs.select("text").mapInArrow(partial(_count_grams, shards=shards, order=order), ROWS)
    # Notes of written files have shard -1 and go along to the end.
    for n in range(order, 1, -1):
        rows = (rows.repartition(shards, "shard").sortWithinPartitions("shard")
                .mapInArrow(partial(_write_level, folder=folder, shards=shards, n=n, top=n == order), ROWS))
    notes = (rows.repartition(shards, "shard").sortWithinPartitions("shard")
             .mapInArrow(partial(_write_singles, folder=folder), ROWS).collect())
    files = {n: ([""] * shards, [""] * shards) for n in range(1, order + 1)}
    stats = {n: np.zeros(7, np.int64) for n in files}
    for note in notes:
        n = int(note["kind"])
        shard, *values = bytes(note["blob"]).decode().split("\t")
        stats[n] += np.array(values[-7:], np.int64)
        files[n][0][int(shard)] = "\t".join(values[:-7][:2])
        files[n][1][int(shard)] = "\t".join(values[:-7][2:])
    levels = [Level(*files[n], _discounts(stats[n][:4])) for n in range(2, order + 1)]
    low_discounts = _discounts(stats[1][:4])
    tokens, words, kinds = (int(x) for x in stats[2][4:])
    return LanguageModel(levels, files[1][0], low_discounts,
                         float(low_discounts @ stats[1][4:]) / kinds if kinds else 1.0, tokens, words, kinds)


def _look_up(shard: np.ndarray, keys: np.ndarray, names: list[str], columns: int) -> np.ndarray:
    """Values of each key, zeros where a shard lacks it."""
    found = np.zeros((columns, len(keys)))
    order = np.lexsort((keys, shard))
    cuts = np.searchsorted(shard[order], np.arange(len(names) + 1))
    for i in np.flatnonzero(np.diff(cuts)):
        if not names[i]:
            continue
        own = order[cuts[i]:cuts[i + 1]]
        parts = [mapped_array(n) for n in names[i].split("\t")]
        known, values = (parts[0], np.atleast_2d(parts[1])) if len(parts) == 2 else (parts[0][0], parts[0][1:])
        at = np.minimum(np.searchsorted(known, keys[own]), len(known) - 1)
        hit = known[at] == keys[own]
        for c, v in enumerate(values):
            found[c, own[hit]] = v[at[hit]]
    return found


def _discount(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0.0], discounts])[np.minimum(counts, 3).astype(np.int64)]


def token_chances(batch: pa.RecordBatch, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text index of every token, distinct words, the place of each token among them, and its probability."""
    shards = len(model.singles)
    doc, history = _tokens(batch, len(model.levels) + 1)
    words, at_word = np.unique(history[-1], return_inverse=True)
    seen = _look_up(shard_of(words, shards), words, model.singles, 1)[0]
    low = (seen - _discount(seen, model.low_discounts)) / max(model.kinds_of_pairs, 1)
    chance = (low + model.low_rest / (model.words + 1))[at_word]
    for n, level in enumerate(model.levels, 2):
        context = _context(history[-n:-1])
        contexts, at = np.unique(context, return_inverse=True)
        total, one, two, more = _look_up(shard_of(contexts, shards), contexts, level.contexts, 5 if n == 2 else 4)[:4]
        known = np.maximum(total, 1)
        rest = np.where(total > 0, (np.stack([one, two, more]).T @ level.discounts) / known, 1.0)
        grams, first, of_gram = np.unique(_pair_key(context, history[-1]), return_index=True, return_inverse=True)
        counts = _look_up(shard_of(context[first], shards), grams, level.grams, 1)[0]
        chance = ((counts - _discount(counts, level.discounts))[of_gram] / known[at]) + rest[at] * chance
    return doc, words, at_word, chance


def _score(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    shards = len(model.singles)
    for batch in T.slices(batches):
        doc, words, at_word, chance = token_chances(batch, model)
        # A word's count is its total as a context; each text has one start and one end.
        counted = np.where(words == END, START, words)
        plain = _look_up(shard_of(counted, shards), counted, model.levels[0].contexts, 5)[4]
        base = np.log10((plain + 0.1) / (model.tokens + 0.1 * (model.words + 1)))
        n = batch.num_rows
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "n_tokens": pa.array(np.bincount(doc, minlength=n), pa.int64()),
            "n_known": pa.array(np.bincount(doc[plain[at_word] > 0], minlength=n), pa.int64()),
            "base_score": pa.array(np.bincount(doc, base[at_word], n)),
            "score": pa.array(np.bincount(doc, np.log10(chance), n))})


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """log10 probability of every text under the model and under plain word counts."""
    return docs.select("doc_id", "text").mapInArrow(
        partial(_score, model=model),
        "doc_id long, n_tokens long, n_known long, base_score double, score double")


def perplexity(scores: DataFrame, column: str = "score") -> float:
    """Perplexity per token over all scored texts."""
    total = scores.agg(F.sum(column).alias("s"), F.sum("n_tokens").alias("n")).first()
    return 10 ** (-total["s"] / total["n"])
