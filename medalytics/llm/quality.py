"""Quality rules: fixed counts, and a line model that tells content from boilerplate.

The counts catch texts that are too short or repeat themselves. For the rest a
linear-chain conditional random field labels the lines of a text as content or
boilerplate; Viterbi decoding finds the likeliest sequence of labels, and the
text is kept if enough of its words stand in content lines.

The field is trained on a bounded sample of labelled documents: the lines of
good ones count as content, those of bad ones as boilerplate. Without labels
all lines are content. Null, empty and blank texts have no words and fail.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalytics.llm import text as T

MIN_WORDS = 50
MAX_REPEATED = 50  # per cent of words in repeated three-word windows
MIN_CONTENT = 0.5  # share of words in content lines
#: Labelled documents to train on, at most.
MAX_LABELLED = 4_000
#: Lines in one training sequence; longer documents give several.
TRAINED_LINES = 40

_LEVELS = 12
_CLASSES = {
    "letter": [*range(65, 91), *range(97, 123), *range(128, 256)], "digit": range(48, 58),
    "upper": range(65, 91), "symbol": b"#*$%&|<>", "stop": b".!?", "comma": b",;:", "bar": b"|",
    "brace": b"{}[]()=/\\_@",
}
_IS = {k: np.isin(np.arange(256), list(v)) for k, v in _CLASSES.items()}
_FEATURES = len(_CLASSES) + 6


class LineModel(NamedTuple):
    """Weights of (feature, level, label) and of (label, next label); label 1 is content."""

    emit: np.ndarray
    move: np.ndarray


class Lines(NamedTuple):
    """Non-blank lines of a slice: text index, words and feature levels; repeats per text."""

    doc: np.ndarray
    words: np.ndarray
    levels: np.ndarray
    repeated: np.ndarray


def _sums(flags: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[end] - total[start]


def _seen_before(doc: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether an equal hash of the same text comes earlier, and how many there are in all."""
    order = np.lexsort((np.arange(len(h)), h, doc))
    new = np.ones(len(h), bool)
    new[1:] = (doc[order][1:] != doc[order][:-1]) | (h[order][1:] != h[order][:-1])
    group = np.cumsum(new) - 1
    again, size = np.empty(len(h), bool), np.empty(len(h), np.int64)
    again[order], size[order] = ~new, np.bincount(group, minlength=1)[group] if len(h) else 0
    return again, size


def read_lines(data: np.ndarray, offsets: np.ndarray, w: T.Words) -> Lines:
    """Lines with at least one word, described by levels of 0 to 11."""
    n = len(offsets) - 1
    breaks = np.flatnonzero(data == 10)
    start = np.union1d(offsets[:-1][np.diff(offsets) > 0], breaks + 1)
    start = start[start < len(data)]
    ends = np.concatenate([start[1:], [len(data)]]) if len(start) else start
    end = ends - (data[ends - 1] == 10) if len(start) else start
    at = np.searchsorted(w.start, start)
    count = np.searchsorted(w.start, end) - at
    full = count > 0
    start, end, at, count = start[full], end[full], at[full], count[full]
    doc = np.searchsorted(offsets, start, "right") - 1
    again, _ = _seen_before(doc, T.range_hashes(data, start, end, fold=False))
    repeated = np.bincount(doc[again], minlength=n)
    size = np.maximum(end - start, 1)
    line = np.searchsorted(start, w.start, "right") - 1
    word_again, _ = _seen_before(line, w.hash)
    shares = [_sums(flags[data], start, end) / size for flags in _IS.values()]
    shares.append(_sums(word_again, at, at + count) / count)
    scaled = [np.minimum(np.ceil(x * 10), 10) + (x > 0.03) for x in shares]
    logs = [np.log2(count + 1), np.log2(size / count + 1) * 2]
    last, first = data[end - 1], data[start]
    flags = [_IS["stop"][last], _IS["upper"][first] | (first > 127), again]
    levels = np.stack([*scaled, *logs, *flags], axis=1) if len(start) else np.zeros((0, _FEATURES))
    return Lines(doc, count, np.clip(levels, 0, _LEVELS - 1).astype(np.int8), repeated)


def _sequences(doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the sequence of each line, and its place there."""
    new = np.concatenate([[True], doc[1:] != doc[:-1]])
    first = np.flatnonzero(new)
    number = np.cumsum(new) - 1
    return number, np.arange(len(doc)) - first[number]


def _scores(levels: np.ndarray, emit: np.ndarray) -> np.ndarray:
    return sum(emit[f, levels[:, f]] for f in range(levels.shape[1]))


def decode(doc: np.ndarray, levels: np.ndarray, model: LineModel) -> np.ndarray:
    """The likeliest label of every line (Viterbi over all texts side by side)."""
    labels = np.ones(len(doc), np.int8)
    if not len(doc):
        return labels
    score = _scores(levels, model.emit)
    number, place = _sequences(doc)
    order = np.argsort(place, kind="stable")
    cuts = np.searchsorted(place[order], np.arange(place.max() + 2))
    back = np.zeros((len(doc), 2), np.int8)
    for a, b in zip(cuts[1:], cuts[2:]):
        i = order[a:b]
        paths = score[i - 1][:, :, None] + model.move
        back[i] = paths.argmax(axis=1)
        score[i] += paths.max(axis=1)
    last = np.append(number[1:] != number[:-1], True)
    labels[last] = score[last].argmax(axis=1)
    for a, b in zip(cuts[-2:0:-1], cuts[:0:-1]):
        i = order[a:b]
        labels[i - 1] = back[i, labels[i]]
    return labels


def train(doc: np.ndarray, levels: np.ndarray, label: np.ndarray, steps: int = 200) -> LineModel:
    """Maximise the likelihood of the labels by gradient steps (forward-backward)."""
    emit, move = np.zeros((levels.shape[1], _LEVELS, 2)), np.zeros((2, 2))
    if not len(doc) or label.min() == label.max():
        return LineModel(emit, move)
    number, place = _sequences(doc)
    n, longest = number[-1] + 1, place.max() + 1
    there = np.zeros((longest, n), bool)
    there[place, number] = True
    gold = np.zeros((longest, n), np.int64)
    gold[place, number] = label
    pairs = there[1:]
    gold_moves = np.array([[(pairs & (gold[:-1] == a) & (gold[1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    means, squares = [0.0, 0.0], [0.0, 0.0]
    for step in range(1, steps + 1):
        score = np.zeros((longest, n, 2))
        score[place, number] = _scores(levels, emit)
        ahead = [score[0]]
        for t in range(1, longest):
            new = np.logaddexp.reduce(ahead[-1][:, :, None] + move, axis=1) + score[t]
            ahead.append(np.where(there[t][:, None], new, ahead[-1]))
        total = np.logaddexp.reduce(ahead[-1], axis=1)
        behind, moves = np.zeros((n, 2)), np.zeros((2, 2))
        chance = np.zeros((longest, n, 2))
        for t in range(longest - 1, -1, -1):
            chance[t] = np.exp(ahead[t] + behind - total[:, None])
            if t:
                both = ahead[t - 1][:, :, None] + move + (score[t] + behind)[:, None, :]
                moves += np.exp(both - total[:, None, None])[there[t]].sum(axis=0)
                behind = np.where(there[t][:, None], np.logaddexp.reduce(
                    move + (score[t] + behind)[:, None, :], axis=2), behind)
        error = -chance[place, number]
        error[np.arange(len(label)), label] += 1
        slope = np.zeros_like(emit)
        for f in range(levels.shape[1]):
            for k in (0, 1):
                slope[f, :, k] = np.bincount(levels[:, f], error[:, k], _LEVELS)
        for i, (weights, g) in enumerate(((emit, slope), (move, gold_moves - moves))):
            g = g / len(label) - 1e-4 * weights
            means[i] = 0.9 * means[i] + 0.1 * g
            squares[i] = 0.99 * squares[i] + 0.01 * g * g
            weights += 0.1 * (means[i] / (1 - 0.9 ** step)) / (np.sqrt(squares[i] / (1 - 0.99 ** step)) + 1e-8)
    return LineModel(emit, move)


def _labelled_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in T.slices(batches):
        data, offsets = T.flat(batch.column("text"))
        lines = read_lines(data, offsets, T.words(data, offsets, fold=False))
        ids, good = batch.column("doc_id").to_numpy(), batch.column("quality").to_numpy()
        yield pa.record_batch({"doc_id": pa.array(ids[lines.doc]), "place": pa.array(_sequences(lines.doc)[1]
                              if len(lines.doc) else np.zeros(0, np.int64)),
                               "quality": pa.array(good[lines.doc]),
                               "levels": pa.array(list(map(bytes, lines.levels)), pa.binary())})


def fit_lines(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> LineModel:
    """Train on at most ``max_labelled`` rows of ``labels`` (doc_id, quality 0 or 1).

    The documents are chosen by a hash of their ids. Of equal lines with equal
    labels in the sample, each document's own count: weights follow the text
    that a reader of the corpus meets.
    """
    chosen = (labels.select("doc_id", F.col("quality").cast("int").alias("quality")).dropna()
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    lines = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .mapInArrow(_labelled_lines, "doc_id long, place long, quality int, levels binary")
             .groupBy("doc_id", (F.col("place") / TRAINED_LINES).cast("long").alias("part"))
             .agg(F.max("quality").alias("quality"), F.sort_array(F.collect_list(F.struct("place", "levels"))).alias("lines"))
             .orderBy(F.xxhash64("doc_id", "part")).limit(2 * max_labelled)
             .select("quality", F.col("lines.levels").alias("levels")).collect())
    if not lines:
        return LineModel(np.zeros((_FEATURES, _LEVELS, 2)), np.zeros((2, 2)))
    sizes = [len(r["levels"]) for r in lines]
    levels = np.frombuffer(b"".join(b"".join(r["levels"]) for r in lines), np.int8).reshape(-1, _FEATURES)
    return train(np.repeat(np.arange(len(lines)), sizes), levels,
                 np.repeat([r["quality"] for r in lines], sizes))


def judge_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """Counts, the fixed rules' verdict and the final one for every document."""
    def run(batches):
        for batch in T.slices(batches):
            n = batch.num_rows
            data, offsets = T.flat(batch.column("text"))
            w = T.words(data, offsets, fold=False)
            per_text = lambda flags: _sums(flags, offsets[:-1], offsets[1:])
            n_words = np.bincount(w.doc, minlength=n)
            lines = read_lines(data, offsets, w)
            windows = T.window_hashes(w.hash, 3)
            own = w.doc[:len(windows)]
            inside = np.flatnonzero(own == w.doc[2:]) if len(windows) else np.zeros(0, np.int64)
            _, size = _seen_before(own[inside], windows[inside])
            often = np.zeros(len(w.doc), bool)
            for k in range(3):
                often[inside[size > 1] + k] = True
            repeats = np.bincount(w.doc[often], minlength=n)
            failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEATED * n_words)
            content = np.bincount(lines.doc, lines.words * decode(lines.doc, lines.levels, model), n)
            share = content / np.maximum(n_words, 1)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_words": pa.array(n_words, pa.int64()),
                "word_chars": pa.array(per_text(~T.SPACE[data] & (data & 0xC0 != 0x80)), pa.int64()),
                "n_symbols": pa.array(per_text(_IS["symbol"][data]), pa.int64()),
                "n_dup_lines": pa.array(lines.repeated, pa.int64()),
                "n_repeat_words": pa.array(repeats, pa.int64()), "base_failed": pa.array(failed),
                "kept": pa.array(~failed & (share >= MIN_CONTENT)), "content_share": pa.array(share)})
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
             "n_repeat_words long, base_failed boolean, kept boolean, content_share double")
