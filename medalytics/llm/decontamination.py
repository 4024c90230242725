"""Benchmark passages in a corpus, also reworded ones, by latent semantic search.

Documents are read as overlapping passages, each a vector of word weights
(frequency times inverse document frequency over the whole corpus) over the
words of the benchmark, which a truncated singular value decomposition maps to
fewer dimensions. The decomposition is a randomised one: tasks count how often two
words share a passage, and the counts are multiplied with a random matrix, so that
only matrices of a fixed size reach the driver.

Text is compared word by word with every item of which it holds enough words;
the number of an item's words in a stretch of text bounds their longest common
subsequence, so no match is passed over. A match has a long common subsequence,
or a shorter one together with the item's most telling words, which carry its
answer, and a near place in the latent space.

The decomposition, the word weights and the search cover every passage of every
document; the items themselves are fitted too. Items are searched for in blocks
of bounded size. Null, empty and blank texts and items
match nothing. An item that occurs twice is reported under each of its ids.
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
from medalytics.session import stored

STEP = 10  # words between passage starts
STEPS = 4  # a passage has STEP * STEPS words
#: Most dimensions of the latent space, and items compared in one such space on average.
RANK, BLOCK_ITEMS = 256, 250
#: Text behind one matrix of sums, and tasks that add these matrices up.
FIT_BYTES, SUM_TASKS = 32_000_000, 8
#: Pairs of words that a task counts; more known words are dealt to several tasks.
PAIR_CELLS = 25_000_000
#: Rows of pairs that are sent together, and words after which counts could run over.
BLOCK_ROWS, MOST_COUNTED = 512, 20_000_000
#: Needed of a match that only its telling words make one.
MIN_COSINE = 0.4
#: Share of an item's words in the common subsequence: enough alone, and with its telling words.
MIN_COMMON, MIN_REWORDED = 0.7, 0.5
TELLING_WORDS = 6
#: Cells of the table that shows which words stand in which stretches of text.
TABLE_CELLS = 8_000_000
PARTS = "block int, part binary"
MATCHES = "doc_id long, item_id long, cosine double, common double"


class Items(NamedTuple):
    """One block of benchmark items with the space that passages are compared in."""

    ids: list
    words: list[np.ndarray]
    telling: list[set]
    vectors: np.ndarray
    known: np.ndarray
    rows: np.ndarray


class Sizes(NamedTuple):
    """Items of one block with about the same number of words, for the search."""

    at: np.ndarray  # places in the block
    size: np.ndarray  # words of each
    counts: np.ndarray  # how often each known word stands in each
    telling: np.ndarray  # places of the telling words of each
    reach: int  # words of text that the longest is compared with


def _known_words(w: T.Words, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words that are in the sorted ``known``, and their places there."""
    # The first bits of a hash lead next to its place, which is faster than a binary search.
    first = np.searchsorted(known, np.arange(1 << 16, dtype=np.uint64) << np.uint64(48))
    at = first[w.hash >> np.uint64(48)]
    ended = np.append(known, np.uint64(2**64 - 1))
    for _ in range(int(np.diff(first, append=len(known)).max())):
        at += ended[at] < w.hash
    hit = np.flatnonzero((ended[at] == w.hash) & (at < len(known)))
    return hit, at[hit]


def _count_docs(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    seen, total = np.zeros(len(known), np.int64), 0
    for batch in T.slices(batches):
        w = T.words(*T.flat(batch.column("text")))
        hit, at = _known_words(w, known)
        seen += np.bincount(np.unique(w.doc[hit] * len(known) + at) % len(known), minlength=len(known))
        total += batch.num_rows
    yield pa.record_batch({"word": pa.array([*range(len(known)), -1], pa.int64()), "n": pa.array([*seen, total], pa.int64())})


def word_weights(docs: DataFrame, known: np.ndarray) -> np.ndarray:
    """Inverse document frequency of each known word hash over all documents."""
    sums = (docs.select("text").mapInArrow(partial(_count_docs, known=known), "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))
    counts = dict(sums.collect())  # one row per known word
    total = counts.pop(-1, 0)
    seen = np.array([counts.get(i, 0) for i in range(len(known))], float)
    return np.log((total + 2) / (seen + 1))


def _count_pairs(batches: Iterator[pa.RecordBatch], known: np.ndarray, low: int, high: int) -> Iterator[pa.RecordBatch]:
    """Twice the passages that each two places of text share, added up by the words there.

    The first place holds one of the known words ``low:high``. A place shares each of its
    passages with itself once, and passages start every ``STEP`` words.
    """
    pairs, counted = np.zeros((high - low, len(known)), np.uint32), 0
    flat = pairs.reshape(-1)

    def blocks():
        for a in range(0, len(pairs), BLOCK_ROWS):
            yield pa.record_batch({"block": pa.array([low + a], pa.int32()), "part": pa.array(
                [pairs[a:a + BLOCK_ROWS].astype(np.float32).tobytes()], pa.binary())})

    for batch in T.slices(batches):
        w = T.words(*T.flat(batch.column("text")))
        if counted + len(w.hash) > MOST_COUNTED:
            yield from blocks()
            pairs[:], counted = 0, 0
        counted += len(w.hash)
        hit, at = _known_words(w, known)
        length = np.bincount(w.doc, minlength=batch.num_rows)
        doc = w.doc[hit]
        step = (hit - (np.cumsum(length) - length)[doc]) // STEP
        # Empty steps after each text keep its passages apart from the next text's.
        steps = -(-length // STEP) + STEPS - 1
        place, row = (np.cumsum(steps) - steps)[doc] + step, at - low
        first, k = np.flatnonzero((row >= 0) & (row < len(pairs))), 0
        np.add.at(flat, row[first] * len(known) + at[first], np.minimum(STEPS, step[first] + 1).astype(np.uint32))
        while len(first):
            k += 1
            first = first[:np.searchsorted(first, len(at) - k)]
            apart = place[first + k] - place[first]
            near = apart < STEPS
            first, apart = first[near], apart[near]
            shared = 2 * np.minimum(STEPS - apart, step[first] + 1)
            np.add.at(flat, row[first] * len(known) + at[first + k], shared.astype(np.uint32))
    yield from blocks()


def _add_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, part in zip(batch.column("block").to_pylist(), batch.column("part")):
            total[block] = total.get(block, 0) + np.frombuffer(part.as_buffer(), np.float32).astype(float)
    for block, sums in total.items():
        yield pa.record_batch({"block": pa.array([block], pa.int32()),
                               "part": pa.array([sums.astype(np.float32).tobytes()], pa.binary())})


def _multiply(batches: Iterator[pa.RecordBatch], matrix: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The counted pairs, in either order, times a matrix; in parts that are to be added up."""
    for batch in batches:
        for low, part in zip(batch.column("block").to_pylist(), batch.column("part")):
            pairs = np.frombuffer(part.as_buffer(), np.float32).reshape(-1, len(matrix)) / 2
            total, own = pairs.T @ matrix[low:low + len(pairs)], slice(low, low + len(pairs))
            total[own] += pairs @ matrix
            for k, rows in enumerate(np.array_split(total, SUM_TASKS)):
                yield pa.record_batch({"block": pa.array([k], pa.int32()), "part": pa.array([rows.tobytes()], pa.binary())})


def _added(parts: DataFrame) -> DataFrame:
    return parts.repartition(SUM_TASKS, "block").mapInArrow(_add_parts, PARTS)


def fit_basis(texts: DataFrame, known: np.ndarray, weights: np.ndarray, rank: int = RANK) -> np.ndarray:
    """Leading right singular vectors of the passages of ``texts`` (randomised SVD).

    The texts are read once. What the passages A do to a matrix M, A'(A M), follows
    from how often each two words share a passage.
    """
    height = max(PAIR_CELLS // len(known), 1)
    pairs = stored(_added(reduce(DataFrame.unionByName, [
        texts.select("text").mapInArrow(partial(_count_pairs, known=known, low=low, high=min(low + height, len(known))), PARTS)
        for low in range(0, len(known), height)])), "word-pairs")
    scale = weights[:, None].astype(np.float32)

    def product(matrix: np.ndarray) -> np.ndarray:
        sums = _added(pairs.mapInArrow(partial(_multiply, matrix=(matrix * scale).astype(np.float32)), PARTS)).collect()
        data = b"".join(bytes(r["part"]) for r in sorted(sums, key=lambda r: r["block"]))
        return np.frombuffer(data, np.float32).reshape(matrix.shape) * scale

    width = min(rank + 8, len(known))
    basis, _ = np.linalg.qr(product(np.random.default_rng(7).standard_normal((len(known), width))))
    _, turn = np.linalg.eigh(basis.T @ product(basis))
    return (basis @ turn[:, ::-1][:, :rank]).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _prepare_block(docs: DataFrame, tasks: int, rows: list) -> Items | None:
    w = T.words(*T.flat(pa.array([r["text"] for r in rows], pa.string())))
    if not len(w.hash):
        return None
    known = np.unique(w.hash)
    rarity = word_weights(docs, known)
    cuts = np.searchsorted(w.doc, np.arange(len(rows) + 1))
    places = [np.unique(np.searchsorted(known, w.hash[a:b])) for a, b in zip(cuts, cuts[1:])]
    rarest = [at[np.argsort(-rarity[at], kind="stable")] for at in places]
    texts = docs.sparkSession.createDataFrame([(r["text"],) for r in rows], "text string")
    basis = fit_basis(docs.select("text").coalesce(tasks).unionByName(texts.coalesce(1)), known, rarity) * rarity[:, None].astype(np.float32)
    ids, words, telling, vectors = [], [], [], []
    for r, a, b, at in zip(rows, cuts, cuts[1:], rarest):
        if b > a:
            ids.append(r["item_id"])
            words.append(w.hash[a:b])
            vectors.append(basis[np.searchsorted(known, w.hash[a:b])].sum(axis=0))
            telling.append(set(known[at[:TELLING_WORDS]].tolist()))
    return Items(ids, words, telling, _unit(np.stack(vectors)), known, basis)


def prepare_items(docs: DataFrame, benchmark: DataFrame) -> list[Items]:
    """Blocks of benchmark items (item_id, text) ready to be searched for."""
    items = benchmark.select("item_id", "text").where("text is not null")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(size // FIT_BYTES, SUM_TASKS)
    n_blocks = items.count() // BLOCK_ITEMS + 1
    own = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    blocks = [_prepare_block(docs, tasks, items.where(own == i).collect()) for i in range(n_blocks)]
    return [b for b in blocks if b is not None]


def common_words(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, one machine word operation per text word."""
    places: dict[int, int] = {}
    for i, h in enumerate(item.tolist()):
        places[h] = places.get(h, 0) | 1 << i
    full = (1 << len(item)) - 1
    free = full
    for h in text.tolist():
        hit = free & places.get(h, 0)
        if hit:
            free = (free + hit | free - hit) & full
    return len(item) - free.bit_count()


def _compared(size: int) -> tuple[int, int]:
    """Words between the starts of the texts that an item is compared with, and their length.

    Any text of twice the item's words and one passage more lies in one of them.
    """
    step = max(STEP, size // 4)
    return step, 2 * size + STEP * STEPS + step


def _by_size(items: Items) -> list[Sizes]:
    size = np.array([len(x) for x in items.words])
    power = np.frexp(size)[1]
    found = []
    for own in (np.flatnonzero(power == p) for p in np.unique(power)):
        counts = np.zeros((len(items.known), len(own)), np.float32)
        for c, i in enumerate(own):
            np.add.at(counts[:, c], np.searchsorted(items.known, items.words[i]), 1)
        telling = [np.resize(np.searchsorted(items.known, sorted(items.telling[i])), TELLING_WORDS) for i in own]
        found.append(Sizes(own, size[own], counts, np.stack(telling), _compared(int(size[own].max()))[1]))
    return found


def _candidates(w: T.Words, hit: np.ndarray, place: np.ndarray, items: Items, sizes: Sizes) -> Iterator[tuple[int, int, int]]:
    """(first word, end, item) of each stretch of text with enough of an item's words to match it.

    ``hit`` and ``place`` are the known words of the text, as found by ``_known_words``.
    Stretches are twice as long as the compared texts and overlap by half, so
    that each compared text lies within one.
    """
    docs, first, length = np.unique(w.doc, return_index=True, return_counts=True)
    if not len(docs):
        return
    pieces = np.maximum(-(-length // sizes.reach) - 1, 1)
    base = np.cumsum(pieces) - pieces
    owner = np.repeat(np.arange(len(docs)), pieces)
    doc = np.repeat(np.arange(len(docs)), length)[hit]
    piece = (hit - first[doc]) // sizes.reach
    own = base[doc] + np.minimum(piece, pieces[doc] - 1)
    before = base[doc] + np.maximum(piece - 1, 0)
    rows = max(TABLE_CELLS // len(items.known), 1)
    for low in range(0, len(owner), rows):
        present = np.zeros((min(rows, len(owner) - low), len(items.known)), np.float32)
        for stretch in (own, before):
            a, b = np.searchsorted(stretch, [low, low + rows])
            present[stretch[a:b] - low, place[a:b]] = 1
        held = (present @ sizes.counts + 0.01) / sizes.size
        at, item = np.nonzero(held >= MIN_REWORDED)
        enough = (held[at, item] >= MIN_COMMON) | present[at[:, None], sizes.telling[item]].all(axis=1)
        for s, i in zip((at[enough] + low).tolist(), sizes.at[item[enough]].tolist()):
            d = owner[s]
            start = int(first[d] + (s - base[d]) * sizes.reach)
            yield start, min(start + 2 * sizes.reach, int(first[d] + length[d])), i


def _cosine(text: np.ndarray, items: Items, i: int) -> float:
    """Nearness of an item to the part of a text, as long as the item, that is nearest to it."""
    at = np.minimum(np.searchsorted(items.known, text), len(items.known) - 1)
    rows = items.rows[at] * (items.known[at] == text)[:, None]
    sums = np.concatenate([np.zeros((1, rows.shape[1])), np.cumsum(rows, axis=0, dtype=float)])
    start = np.arange(0, max(len(text) - len(items.words[i]), 0) + STEP, STEP)
    start = np.minimum(start, max(len(text) - len(items.words[i]), 0))
    end = np.minimum(start + len(items.words[i]), len(text))
    return float((_unit(sums[end] - sums[start]) @ items.vectors[i]).max())


def _matches(w: T.Words, items: Items, groups: list[Sizes]) -> list[tuple[int, int, float, float]]:
    """(text, item, cosine, common share) of each item found in each text, once."""
    best: dict[tuple[int, int], tuple[float, float]] = {}
    found = _known_words(w, items.known)
    for start, end, i in (c for sizes in groups for c in _candidates(w, *found, items, sizes)):
        doc, item = int(w.doc[start]), items.words[i]
        most = common_words(item, w.hash[start:end]) / len(item)
        if most < MIN_REWORDED or most <= best.get((doc, i), (0, 0))[1]:
            continue
        step, length = _compared(len(item))
        for a in range(start, max(end - length, start) + step, step):
            text = w.hash[a:min(a + length, end)]
            common = common_words(item, text) / len(item)
            if common < MIN_REWORDED or common <= best.get((doc, i), (0, 0))[1]:
                continue
            if common < MIN_COMMON and not items.telling[i] <= set(text.tolist()):
                continue
            cosine = _cosine(text, items, i)
            if common >= MIN_COMMON or cosine >= MIN_COSINE:
                best[doc, i] = (cosine, common)
                if common == most:
                    break
    return [(d, i, *v) for (d, i), v in best.items()]


def find_items(docs: DataFrame, blocks: list[Items]) -> DataFrame:
    """(doc_id, item_id, cosine, common) of every benchmark item found in a document."""
    def run(batches):
        groups = [_by_size(items) for items in blocks]
        for batch in T.slices(batches):
            ids = batch.column("doc_id").to_pylist()
            w = T.words(*T.flat(batch.column("text")))
            rows = [(ids[d], items.ids[i], c, s) for items, sizes in zip(blocks, groups)
                    for d, i, c, s in _matches(w, items, sizes)]
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.record_batch({c: pa.array([r[k] for r in rows], kinds[k])
                                   for k, c in enumerate(("doc_id", "item_id", "cosine", "common"))})
    return docs.select("doc_id", "text").mapInArrow(run, MATCHES)


def drop_contaminated(docs: DataFrame, blocks: list[Items]) -> DataFrame:
    """The rows of ``docs``, all columns, that hold no benchmark item."""
    def run(batches):
        groups = [_by_size(items) for items in blocks]
        for batch in T.slices(batches):
            keep = np.ones(batch.num_rows, bool)
            w = T.words(*T.flat(batch.column("text")))
            for items, sizes in zip(blocks, groups):
                keep[[d for d, *_ in _matches(w, items, sizes)]] = False
            yield batch.filter(pa.array(keep))
    return docs.mapInArrow(run, docs.schema)
