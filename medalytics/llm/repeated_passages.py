"""Removal of passages that repeat anywhere in a corpus, by suffix arrays.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts
earlier in the corpus, in a smaller document or further up in the same one.

Every such string holds an anchor, the run of ``GRAM`` bytes with the smallest
hash in it, and equal strings have equal anchors. Anchors are counted first; a
string whose anchor occurs once cannot repeat. The text around the others is
gathered by anchor, once for each different piece: a later copy of a whole
piece repeats from end to end. Each shard of it gets a suffix array by induced
sorting and its permuted common prefixes, which show all strings that are equal
over their full length and which of them comes first.

Texts are UTF-8 bytes; a null text is empty. Matches never cross documents.
Rows with a null id are neither searched nor changed. Rows that repeat an id
count as one document, of which any row's removals apply to all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalytics.llm import text as T
from medalytics.llm.arrays import ROWS, add_up, by_shard, mapped_array, packed, save_array, shard_of
from medalytics.session import new_run_dir

LENGTH = 100
GRAM = 32
SHARD_BYTES = 32_000_000
#: Text sorted at once; only a single anchor's text can be longer.
SORTED_BYTES = 1_500_000
#: Pieces that a task remembers to recognise their copies.
KNOWN_PIECES = 500_000
PIECES = "anchor long, doc_id long, start long, end long, piece binary"


# --- suffix arrays -------------------------------------------------------------------


def _induce(order: np.ndarray, s: np.ndarray, wanted: np.ndarray, free: np.ndarray, step: int) -> None:
    """Place the left neighbours of sorted suffixes, scanning ``order`` in one direction.

    A run of entries is final if nothing it induces lands inside it, so whole
    runs are handled at once. ``free`` is the next free place of each character.
    """
    n, at, size = len(order), 0, 1024
    view = order if step == 1 else order[::-1]
    while at < n:
        end = min(n, at + size)
        source = np.flatnonzero(view[at:end] > 0)
        left = view[at:end][source] - 1
        good = wanted[left]
        source, left = source[good], left[good]
        if not len(left):
            at, size = end, size * 2
            continue
        char = s[left]
        # Sorting is fastest on the narrowest type.
        by_char = np.argsort(char.astype(np.uint16) if len(free) < 65536 else char, kind="stable")
        ordered = char[by_char]
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        counts = np.diff(np.append(first, len(ordered)))
        rank = np.arange(len(ordered)) - np.repeat(first, counts)
        place = np.empty(len(left), np.int64)
        place[by_char] = free[ordered] + step * rank
        seen = place if step == 1 else n - 1 - place
        stop = min(end, int(seen.min()))
        if stop < end:
            own = source < stop - at
            left, char, place = left[own], char[own], place[own]
        order[place] = left
        np.add.at(free, char, step)
        size = max(256, 2 * (stop - at))
        at = stop


def suffix_array(s: np.ndarray) -> np.ndarray:
    """Order of all suffixes of ``s``, whose last value 0 occurs once (induced sorting)."""
    n = len(s)
    if n < 3:
        return np.argsort(s, kind="stable")
    change = np.sign(np.diff(s))
    change = np.append(change, -1)
    turn = np.where(change != 0, np.arange(n), n)
    small = change[np.minimum.accumulate(turn[::-1])[::-1].clip(max=n - 1)] > 0
    small[-1] = True  # suffix smaller than its right neighbour
    least = np.flatnonzero(small[1:] & ~small[:-1]) + 1  # leftmost of each run of them
    counts = np.bincount(s)
    ends = np.cumsum(counts)

    def sort_from(start: np.ndarray) -> np.ndarray:
        """Sort all suffixes from the given order of the leftmost-smaller ones."""
        order = np.full(n, -1, np.int64)
        by_char = np.argsort(s[start], kind="stable")
        chars = s[start][by_char]
        order[ends[chars] - np.searchsorted(chars, chars, "right") + np.arange(len(chars))] = start[by_char]
        _induce(order, s, ~small, ends - counts, 1)
        order[small[order] & (order >= 0)] = -1
        order[0] = n - 1
        _induce(order, s, small, ends - 1, -1)
        order[0] = n - 1
        return order

    # Name the substrings between leftmost-smaller places by their order.
    order = sort_from(least)
    is_least = np.zeros(n, bool)
    is_least[least] = True
    ranked = order[is_least[order]]
    length = np.diff(np.append(least, n))
    size = np.zeros(n, np.int64)
    size[least] = np.minimum(length + 1, n - least)
    a, b = ranked[:-1], ranked[1:]
    equal = size[a] == size[b]
    open_pairs, k = np.flatnonzero(equal), 0
    while len(open_pairs):
        same = s[a[open_pairs] + k] == s[b[open_pairs] + k]
        equal[open_pairs[~same]] = False
        k += 1
        open_pairs = open_pairs[same & (size[a[open_pairs]] > k)]
    names = np.zeros(n, np.int64)
    names[ranked] = np.concatenate([[0], np.cumsum(~equal)])
    reduced = names[least]
    if reduced.max() + 1 < len(least):
        start = least[suffix_array(reduced)]
    else:
        start = np.empty(len(least), np.int64)
        start[reduced] = least
    return sort_from(start)


def common_prefixes(s: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Common prefix of each suffix, in text order, with the one before it in ``order``.

    Only where the characters to the left differ is a prefix compared, up to
    ``most`` characters; elsewhere it is one shorter than its left neighbour's.
    Values of ``most`` and more mean at least ``most``.
    """
    n = len(s)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    compared = (before <= 0) | (np.arange(n) == 0)
    compared[~compared] = s[np.flatnonzero(~compared) - 1] != s[before[~compared] - 1]
    start = np.flatnonzero(compared)
    found = np.zeros(len(start), np.int64)
    alive = np.flatnonzero(before[start] >= 0)
    while len(alive):
        i, j = start[alive] + found[alive], before[start[alive]] + found[alive]
        ok = np.maximum(i, j) < n
        ok[ok] = s[i[ok]] == s[j[ok]]
        alive = alive[ok]
        found[alive] += 1
    last = np.maximum.accumulate(np.where(compared, np.arange(n), 0))
    values = np.zeros(n, np.int64)
    values[start] = found
    return np.maximum(values[last] - (np.arange(n) - last), 0)


def repeats(pieces: list[bytes], doc: np.ndarray, start: np.ndarray, length: int = LENGTH) -> list[np.ndarray]:
    """Per piece: its offsets where a string begins that also starts earlier.

    Piece ``i`` is the text of document ``doc[i]`` from byte ``start[i]`` on.
    """
    sizes = np.array([len(p) for p in pieces])
    s = np.frombuffer(b"\0".join(pieces) + b"\0\0", np.uint8).astype(np.int64) + 2
    first = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    s[first + sizes] = 1  # between pieces
    s[-1] = 0
    order = suffix_array(s)
    shared = common_prefixes(s, order, length)
    piece = np.repeat(np.arange(len(pieces)), sizes + 1)
    offset = np.arange(len(piece)) - first[piece]
    _, rank = np.unique(doc, return_inverse=True)
    place = np.full(len(s), np.iinfo(np.int64).max)
    place[:len(piece)] = np.where(offset + length <= sizes[piece], (rank[piece] << 40) + start[piece] + offset, place[:len(piece)])
    group = np.cumsum(shared[order] < length) - 1
    heads = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    earliest = np.empty(len(s), np.int64)
    earliest[order] = np.minimum.reduceat(place[order], heads)[group]
    again = np.flatnonzero((place > earliest) & (place < np.iinfo(np.int64).max))
    cuts = np.searchsorted(again, np.append(first, len(s)))
    return [again[a:b] - f for a, b, f in zip(cuts, cuts[1:], first)]


# --- anchors -------------------------------------------------------------------------


def _extreme(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over each window of ``width`` values."""
    done = 1
    while done < width:
        more = min(done, width - done)
        values = pick(values[:-more], values[more:])
        done += more
    return values


def _anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of every gram, smallest of each string, its start) for all strings inside a text."""
    width = LENGTH - GRAM + 1
    n = len(data) - LENGTH + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.arange(len(data) - GRAM + 1)
    h = T.range_hashes(data, at, at + GRAM, fold=False)
    least = _extreme(h, width, np.minimum)
    end = np.repeat(offsets[1:], np.diff(offsets))[:n]
    start = np.flatnonzero(np.arange(n) + LENGTH <= end)
    return h, least[start], start


def _count_anchors(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    for batch in T.slices(batches):
        h, least, start = _anchors(*T.flat(batch.column("text")))
        if not len(start):
            continue
        # An anchor counts once for each place where it is a string's smallest gram.
        width = LENGTH - GRAM + 1
        around = np.zeros(len(h) + width - 1, np.uint64)
        around[start + width - 1] = least
        places = h == _extreme(around, width, np.maximum)
        (keys,), counts = add_up([h[places]], np.ones(int(places.sum()), np.int64))
        yield packed("anchors", shards, [keys], counts)


def _write_repeated(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for shard, (keys, counts) in by_shard(batches, 2):
        (keys,), counts = add_up([keys], counts.astype(np.int64))
        yield pa.record_batch({"shard": pa.array([shard], pa.int32()), "file": [save_array(folder, keys[counts > 1])]})


def _pieces(batches: Iterator[pa.RecordBatch], files: list[str]) -> Iterator[pa.RecordBatch]:
    """Text around repeated anchors; a copy of a piece that the task met before goes without it."""
    known_pieces: dict[bytes, tuple[int, int]] = {}
    for batch in T.slices(batches):
        data, offsets = T.flat(batch.column("text"))
        _, least, start = _anchors(data, offsets)
        if not len(start):
            continue
        new = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (np.diff(start) > 1)]))
        first, last, key = start[new], start[np.append(new[1:], len(start)) - 1], least[new]
        shard, often = shard_of(key, len(files)), np.zeros(len(key), bool)
        for i in np.unique(shard):
            if files[i]:
                own, known = np.flatnonzero(shard == i), mapped_array(files[i])
                if len(known):
                    often[own] = known[np.minimum(np.searchsorted(known, key[own]), len(known) - 1)] == key[own]
        first, end, key = first[often], last[often] + LENGTH, key[often].view(np.int64)
        row = np.searchsorted(offsets, first, "right") - 1
        doc, start = batch.column("doc_id").to_numpy()[row], first - offsets[row]
        raw, pieces = data.tobytes(), []
        if len(known_pieces) > KNOWN_PIECES:
            known_pieces.clear()
        for a, b, place in zip(first.tolist(), end.tolist(), zip(doc.tolist(), start.tolist())):
            piece = raw[a:b]
            digest = hashlib.blake2b(piece, digest_size=16).digest()
            if known_pieces.get(digest, place) < place:
                pieces.append(None)
            else:
                known_pieces[digest] = place
                pieces.append(piece)
        pieces = pa.array(pieces, pa.binary())
        # Copies need no company, so they are dealt out by document.
        alone = pieces.is_null().to_numpy(zero_copy_only=False)
        yield pa.record_batch({
            "anchor": pa.array(np.where(alone, doc, key)), "doc_id": pa.array(doc), "start": pa.array(start),
            "end": pa.array(end - offsets[row]), "piece": pieces})


def _sort_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[bytes, tuple[int, int]] = {}
    size, current = 0, None

    def ranges(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
        return pa.record_batch({c: pa.array([r[i] for r in rows], pa.int64()) for i, c in enumerate(("doc_id", "start", "end"))})

    def found() -> pa.RecordBatch:
        doc, start = zip(*held.values())
        rows = []
        for d, s, at in zip(doc, start, repeats(list(held), np.array(doc), np.array(start))):
            if len(at):
                cuts = np.flatnonzero(np.diff(at) > 1)
                rows += [(d, s + int(a), s + int(b) + LENGTH) for a, b in
                         zip(at[np.append(0, cuts + 1)], at[np.append(cuts, len(at) - 1)])]
        return ranges(rows)

    for batch in batches:
        copies = []
        for anchor, doc, start, end, piece in zip(*(c.to_pylist() for c in batch.columns)):
            if piece is None:
                copies.append((doc, start, end))
                continue
            if size > SORTED_BYTES and anchor != current:
                yield found()
                held, size = {}, 0
            current = anchor
            place = (doc, start)
            first = held.get(piece)
            if first is None:
                size += len(piece)
            elif first != place:
                later = max(first, place)
                copies.append((*later, later[1] + len(piece)))
            held[piece] = place if first is None else min(first, place)
        yield ranges(copies)
    if held:
        yield found()


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end): byte ranges covered by strings that also start earlier; they may overlap."""
    folder = new_run_dir(docs.sparkSession, "repeated-passages")
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    shards = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES + 1
    files = [""] * shards
    for row in (texts.select("text").mapInArrow(partial(_count_anchors, shards=shards), ROWS)
                .repartition(shards, "shard").sortWithinPartitions("shard")
                .mapInArrow(partial(_write_repeated, folder=folder), "shard int, file string").collect()):
        files[row["shard"]] = row["file"]
    return (texts.mapInArrow(partial(_pieces, files=files), PIECES)
            .repartition(4 * shards, "anchor").sortWithinPartitions("anchor")
            .mapInArrow(_sort_pieces, "doc_id long, start long, end long"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Sizes, removed runs and digest of what is left, for every document."""
    ranges = repeated_ranges(docs).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges"))

    def run(batches):
        for batch in T.slices(batches):
            rows = []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
                text, left, at, removed, spans, end = (text or "").encode(), [], 0, 0, 0, -1
                for r in found or []:
                    if r["start"] > end:
                        left.append(text[at:r["start"]])
                        spans += 1
                        end = r["start"]
                    removed += max(r["end"] - end, 0)
                    at = end = max(end, r["end"])
                left.append(text[at:])
                rows.append((len(text), removed, spans, hashlib.sha256(b"".join(left)).hexdigest()))
            sizes = {c: pa.array([r[i] for r in rows], pa.int64()) for i, c in enumerate(("n_bytes", "n_removed", "n_spans"))}
            yield pa.record_batch({"doc_id": batch.column("doc_id"), **sizes, "kept_sha256": pa.array([r[3] for r in rows], pa.string())})

    return (docs.select("doc_id", "text").join(ranges, "doc_id", "left").select("doc_id", "text", "ranges")
            .mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))
