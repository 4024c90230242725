"""Toxicity scores that see through disguised spelling.

Insults are often written with digits for letters, letters apart or repeated.
Each such word is read as the noisy output of a channel: every run of equal
characters gives a few possible letters, and a Viterbi search under a
character trigram model, counted over the whole corpus, picks the likeliest
plain word. The restored words are then weighed by the odds with which they
stand in toxic and in other labelled texts.

Null and empty texts have no words and score the share of toxic texts among
the labelled ones. Without any toxic label every score is 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalytics.llm import text as T

#: Letters that a character may stand for, besides itself.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "*": "aeiou"}
#: Characters that may only separate the letters of one word.
SEPARATORS = ".-_*"
#: Labelled texts from which word odds are learned, at most.
MAX_LABELLED = 20_000
THRESHOLD = 0.3

_KINDS = 28  # word edge, a to z, any other character
_CODE = np.full(256, 27, np.uint16)
_CODE[list(T.SPACE.nonzero()[0])] = 0
_CODE[65:91] = _CODE[97:123] = np.arange(1, 27)
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_MARKS = "".join(c for c in STANDS_FOR if not c.isdigit()).encode()
_MARK = np.zeros(256, bool)
_MARK[list(_MARKS)] = True


class ToxicityModel(NamedTuple):
    """Letter log-probabilities, weighed word hashes (sorted), and the line that
    turns a text's summed weight into the log-odds of a toxic label."""

    letters: np.ndarray
    words: np.ndarray
    weights: np.ndarray
    prior: float
    slope: float


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_KINDS ** 3, np.int64)
    for batch in T.slices(batches):
        data, _ = T.flat(batch.column(0))
        code = _CODE[data]
        gram = (code[:-2] * _KINDS + code[1:-1]) * _KINDS + code[2:]
        total += np.bincount(gram, minlength=len(total))
    seen = np.flatnonzero(total)
    yield pa.record_batch({"gram": pa.array(seen, pa.int32()), "n": pa.array(total[seen])})


def letter_model(docs: DataFrame) -> np.ndarray:
    """log P(letter | two letters before) over all texts; the table has a fixed size."""
    counts = np.full(_KINDS ** 3, 0.1)
    grams = (docs.select("text").mapInArrow(_count_letters, "gram int, n long")
             .groupBy("gram").agg(F.sum("n").alias("n")).toPandas())
    counts[grams["gram"].to_numpy(int)] += grams["n"].to_numpy(float)
    counts = counts.reshape(_KINDS, _KINDS, _KINDS)
    return np.log(counts / counts.sum(axis=2, keepdims=True)).astype(np.float32)


def _readings(char: str, count: int) -> list[tuple[str, float]]:
    """Letters that a run of one character can stand for, with log-probabilities."""
    found = []
    if char in SEPARATORS:
        found.append(("", -0.7))
    for letter in STANDS_FOR.get(char, "" if char in SEPARATORS else char):
        once, twice = {1: (0.0, None), 2: (-2.3, -0.1)}.get(count, (-0.7, -0.7))
        found.append((letter, once))
        if twice is not None:
            found.append((letter * 2, twice))
    if not char.isalpha():
        found.append((char * count, -9.0))
    return found


def restore_word(word: str, letters: np.ndarray) -> str:
    """The likeliest plain spelling of a disguised word (Viterbi over its lattice)."""
    word = word.lower()
    best = {(0, 0): (0.0, None)}
    start = 0
    while start < len(word):
        end = start
        while end < len(word) and word[end] == word[start]:
            end += 1
        step: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for reading, cost in _readings(word[start], end - start):
            codes = [ord(c) - 96 if "a" <= c <= "z" else 27 for c in reading]
            for (a, b), (score, path) in best.items():
                score += cost
                for c in codes:
                    score += float(letters[a, b, c])
                    a, b = b, c
                if (a, b) not in step or score > step[a, b][0]:
                    step[a, b] = (score, (path, reading))
        best, start = step, end
    _, path = max(best.items(), key=lambda x: x[1][0] + float(letters[x[0][0], x[0][1], 0]))[1]
    parts = []
    while path:
        path, part = path
        parts.append(part)
    return "".join(reversed(parts))


def _without_punctuation(word: bytes) -> set[bytes]:
    """A word written apart with all marks at its ends, without the outermost, and without any.

    These marks may be letters or punctuation, also one after the other ('i d i o + !').
    """
    cut = {word, word.rstrip(_MARKS)} | ({word.rstrip(word[-1:])} if word[-1] in _MARKS else set())
    return {c for w in cut if w for c in (w, w.lstrip(_MARKS), w.lstrip(w[:1]) if w[0] in _MARKS else w)}


def plain_words(data: np.ndarray, offsets: np.ndarray, restore) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of every word as written and, if disguised, as restored."""
    start, end, doc = T.word_ranges(data, offsets)
    if not len(start):
        return doc, np.zeros(0, np.uint64)
    # Cut punctuation off both ends; a mark before a letter may stand for one.
    letter = _LETTER[data]
    plain = letter | _DIGIT[data]
    head = plain.copy()
    head[:-1] |= _MARK[data[:-1]] & letter[1:]
    heads, tails = np.flatnonzero(head), np.flatnonzero(plain)
    before_head = np.concatenate([[0], np.cumsum(head)])
    before_tail = np.concatenate([[0], np.cumsum(plain)])
    word = before_tail[end] > before_tail[start]
    # A mark that stands alone is no word, but may be a letter of one written apart.
    keep = word | (end - start == 1) & _MARK[data[start]]
    start, end, doc, word = start[keep], end[keep], doc[keep], word[keep]
    if not len(start):
        return doc, np.zeros(0, np.uint64)
    start[word], end[word] = heads[before_head[start[word]]], tails[before_tail[end[word]] - 1] + 1
    hashes = T.range_hashes(data, start[word], end[word])
    code = _CODE[data]
    twice = np.zeros(len(data), bool)
    twice[1:] = letter[1:] & (code[1:] == code[:-1]) & (code[1:] < 27)
    odds = np.concatenate([[0], np.cumsum(~letter)])
    doubles = np.concatenate([[0], np.cumsum(twice)])
    letters = np.concatenate([[0], np.cumsum(letter)])
    disguised = (odds[end] > odds[start]) | (doubles[end] > doubles[start + 1])
    disguised &= letters[end] > letters[start]
    raw = data.tobytes()
    found = [(d, raw[a:b]) for d, a, b in
             zip(doc[disguised].tolist(), start[disguised].tolist(), end[disguised].tolist())]
    # Three or more single characters in a row are one word written apart.
    single = np.concatenate([[False], end - start == 1, [False]])
    rise, fall = np.flatnonzero(single[1:] & ~single[:-1]), np.flatnonzero(~single[1:] & single[:-1])
    for a, b in zip(rise.tolist(), fall.tolist()):
        if b - a >= 3:
            for d in range(int(doc[a]), int(doc[b - 1]) + 1):
                own = b"".join(raw[i:i + 1] for i in start[a:b][doc[a:b] == d].tolist())
                found.extend((d, w) for w in _without_punctuation(own) if len(w) >= 3)
    doc = doc[word]
    if found:
        restored = [restore(w).encode() for _, w in found]
        at = np.concatenate([[0], np.cumsum([len(w) for w in restored])]).astype(np.int64)
        extra = T.range_hashes(np.frombuffer(b"".join(restored), np.uint8), at[:-1], at[1:])
        doc = np.concatenate([doc, np.array([d for d, _ in found])])
        hashes = np.concatenate([hashes, extra])
    return doc, hashes


def _restorer(letters: np.ndarray):
    return lru_cache(200_000)(lambda w: restore_word(w.decode("utf-8", "replace"), letters))


def _distinct(doc: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
    return doc[new], hashes[new]


def _training_rows(batches: Iterator[pa.RecordBatch], letters: np.ndarray) -> Iterator[pa.RecordBatch]:
    restore = _restorer(letters)
    for batch in T.slices(batches):
        data, offsets = T.flat(batch.column("text"))
        w = T.words(data, offsets)
        owner, keys = T.shingles(w.doc, w.hash, batch.num_rows)
        least = []
        for turn in (1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F):
            m = np.full(batch.num_rows, 2**64 - 1, np.uint64)
            np.minimum.at(m, owner, T.mix(keys * np.uint64(turn)))
            least.append(m.view(np.int64))
        doc, hashes = _distinct(*plain_words(data, offsets, restore))
        at = np.searchsorted(doc, np.arange(batch.num_rows + 1))
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "toxic": batch.column("toxic"),
            "m0": pa.array(least[0]), "m1": pa.array(least[1]), "m2": pa.array(least[2]),
            "words": pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(hashes.view(np.int64)))})


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn letter probabilities from all texts and word odds from labelled ones.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null rows are left out). At
    most ``max_labelled`` of them, taken by a hash of the id, are used. Near
    copies among these count once, so that a much-copied text does not make its
    ordinary words look toxic. A word gets weight only if its link with the
    label is unlikely to be chance among all words tested.
    """
    letters = letter_model(docs)
    chosen = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInArrow(partial(_training_rows, letters=letters),
                        "doc_id long, toxic int, m0 long, m1 long, m2 long, words array<long>"))
    for coordinate in ("m0", "m1", "m2"):  # one text of those that share a smallest shingle
        rows = (rows.groupBy(coordinate).agg(F.min_by(F.struct("*"), "doc_id").alias("row"))
                .select("row.*"))
    counts = (rows.withColumn("word", F.explode(F.array_append("words", F.lit(None).cast("long"))))
              .groupBy("word").agg(F.sum("toxic").alias("a"), F.count(F.lit(1)).alias("n")))
    counts = counts.where("word is null or a >= 3").toArrow()  # bounded by max_labelled
    total = counts.filter(pc.is_null(counts["word"]))
    counts = counts.filter(pc.is_valid(counts["word"]))
    n_toxic = total["a"][0].as_py() if len(total) else 0
    n_clean = total["n"][0].as_py() - n_toxic if len(total) else 0
    if not n_toxic:
        return ToxicityModel(letters, np.zeros(0, np.uint64), np.zeros(0), -math.inf, 1.0)
    a = counts["a"].to_numpy().astype(float)
    b = counts["n"].to_numpy() - a
    share = n_toxic / (n_toxic + n_clean)
    gain = a * np.log(a / (a + b) / share)
    gain += np.where(b > 0, b * np.log(np.maximum(b, 1) / (a + b) / max(1 - share, 1e-9)), 0)
    weight = np.log((a + 0.5) / (n_toxic + 1)) - np.log((b + 0.5) / (n_clean + 1))
    # Only words that mark toxic texts as such: common words that lean towards
    # them by way of language or length are no evidence.
    good = (gain > math.log(max(len(counts), 1) + 1)) & (weight > 3)
    word = counts["word"].to_numpy().view(np.uint64)[good]
    order = np.argsort(word)
    model = ToxicityModel(letters, word[order], weight[good][order],
                          math.log(n_toxic / max(n_clean, 0.5)), 1.0)

    def evidence(batches):
        for batch in batches:
            lists = batch.column("words")
            doc = np.repeat(np.arange(batch.num_rows), pc.list_value_length(lists).to_numpy())
            hashes = lists.flatten().to_numpy().view(np.uint64)
            yield pa.record_batch({"toxic": batch.column("toxic"), "sum": pa.array(
                _evidence(doc, hashes, batch.num_rows, model))})

    sums = rows.select("toxic", "words").mapInArrow(evidence, "toxic int, sum double").toArrow()
    prior, slope = _fit_line(sums["sum"].to_numpy(), sums["toxic"].to_numpy(), model.prior)
    return model._replace(prior=prior, slope=slope)


def _fit_line(x: np.ndarray, y: np.ndarray, prior: float) -> tuple[float, float]:
    """Logistic regression on one feature, held near the plain Bayes odds."""
    beta, start = np.array([prior, 1.0]), np.array([prior, 1.0])
    design = np.column_stack([np.ones(len(x)), x])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (y - p) - (beta - start)
        curve = (design * (p * (1 - p))[:, None]).T @ design + np.eye(2)
        step = np.linalg.solve(curve, slope)
        beta += np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(max(beta[1], 0.0))


def _evidence(doc: np.ndarray, hashes: np.ndarray, n_docs: int, model: ToxicityModel) -> np.ndarray:
    """Summed weight of the distinct weighed words of each text."""
    if not len(model.words):
        return np.zeros(n_docs)
    at = np.minimum(np.searchsorted(model.words, hashes), len(model.words) - 1)
    hit = model.words[at] == hashes
    doc, at = _distinct(doc[hit], at[hit])
    return np.bincount(doc, model.weights[at], n_docs).astype(float)  # integers if no word has weight


def _scores(batch: pa.RecordBatch, model: ToxicityModel, restore) -> np.ndarray:
    doc, hashes = plain_words(*T.flat(batch.column("text")), restore)
    odds = model.prior + model.slope * _evidence(doc, hashes, batch.num_rows, model)
    return 1 / (1 + np.exp(-np.clip(odds, -700, 700)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every text; the score estimates the chance of a toxic label."""
    def run(batches):
        restore = _restorer(model.letters)
        for batch in T.slices(batches):
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "score": pa.array(_scores(batch, model, restore))})
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``threshold``."""
    def run(batches):
        restore = _restorer(model.letters)
        for batch in T.slices(batches):
            yield batch.filter(pa.array(_scores(batch, model, restore) < threshold))
    return docs.mapInArrow(run, docs.schema)
