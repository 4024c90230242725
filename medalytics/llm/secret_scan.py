"""Secrets in texts: fixed rules, and strings that look random rather than written.

Three rules find values assigned to secret-like names, access keys and long
hexadecimal strings. Two character models, one of the strings these rules find
and one of all ordinary text, then judge every other long token: it is a
secret if the log-likelihood ratio of its character pairs speaks for a random
string. Both models are counted over all texts.

A null or empty text has no spans. Positions are code points, end exclusive.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalytics.llm import text as T

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
KINDS = ("assign", "access", "hex", "random")
#: Log-likelihood ratio (natural) from which a token counts as random.
MIN_RATIO = 15.0
MASK = "[secret]"

_ALPHABET = b"abcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_N = len(_ALPHABET) + 1  # the last code is any other character
_CODE = np.full(256, _N - 1, np.int64)
_CODE[list(_ALPHABET)] = np.arange(_N - 1)
_CODE[65:91] = _CODE[97:123]  # so that names in mixed case stay ordinary words


def _pairs(data: np.ndarray) -> np.ndarray:
    code = _CODE[data]
    return np.bincount(code[:-1] * _N + code[1:], minlength=_N * _N)


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all rule matches, in order."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    plain, random = np.zeros(_N * _N, np.int64), np.zeros(_N * _N, np.int64)
    for batch in T.slices(batches):
        plain += _pairs(T.flat(batch.column("text"))[0])
        for text in batch.column("text").to_pylist():
            end = 0
            for a, kind, b in rule_spans(text or ""):
                if a < end:  # a string that two rules find is one sample
                    continue
                end = b
                value = ASSIGN.match(text, a)[2] if kind == 0 else text[a:b]
                random += _pairs(np.frombuffer(value.encode(), np.uint8))
    seen = np.flatnonzero(plain + random)
    yield pa.record_batch({"pair": pa.array(seen), "plain": pa.array((plain - random)[seen]),
                           "random": pa.array(random[seen])})


def fit_ratio(docs: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each character pair, random over ordinary.

    Strings that the rules find are the samples of random text; half of the
    random model's weight is an even spread over the alphabet, so that it also
    knows random strings of kinds that the rules do not name.
    """
    sums = (docs.select("text").mapInArrow(_count, "pair long, plain long, random long")
            .groupBy("pair").agg(F.sum("plain").alias("plain"), F.sum("random").alias("random")).toPandas())
    tables = np.zeros((2, _N * _N))
    tables[:, sums["pair"].to_numpy(int)] = sums[["plain", "random"]].to_numpy(float).T
    plain, random = tables.reshape(2, _N, _N)
    plain = (plain + 0.01) / (plain + 0.01).sum(axis=1, keepdims=True)
    random = 0.5 * (random + 0.01) / (random + 0.01).sum(axis=1, keepdims=True) + 0.5 / (_N - 1)
    return np.log(random / plain)


def find_spans(text: str, ratio: np.ndarray) -> list[tuple[int, int, int]]:
    """All spans: those of the rules, and random tokens that touch none of them."""
    found = rule_spans(text)
    for m in TOKEN.finditer(text):
        a, b = m.span()
        code = _CODE[np.frombuffer(m[0].encode(), np.uint8)]
        if ratio[code[:-1], code[1:]].sum() >= MIN_RATIO and not any(
                x < b and a < y for x, k, y in found if k < 3):
            found.append((a, 3, b))
    return sorted(found)


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def _scan(batches: Iterator[pa.RecordBatch], ratio: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in T.slices(batches):
        spans = [find_spans(t or "", ratio) for t in batch.column("text").to_pylist()]
        counts = [[sum(k == kind for _, k, _ in s) for s in spans] for kind in range(3)]
        rules = [_written([x for x in s if x[1] < 3]) for s in spans]
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"),
            **{f"n_{KINDS[k]}": pa.array(counts[k], pa.int64()) for k in range(3)},
            "base_sha256": pa.array([hashlib.sha256(r.encode()).hexdigest() for r in rules], pa.string()),
            "spans": pa.array([_written(s) for s in spans], pa.string())})


def scan_secrets(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """Counts, a digest of the rules' spans, and all spans of every document."""
    return docs.select("doc_id", "text").mapInArrow(
        partial(_scan, ratio=ratio),
        "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def mask_text(text: str, ratio: np.ndarray) -> str:
    """The text with the value of every secret replaced by ``MASK``."""
    parts, at = [], 0
    for a, kind, b in find_spans(text, ratio):
        if kind == 0:
            a = ASSIGN.match(text, a).start(2)
        if a >= at:
            parts += [text[at:a], MASK]
        at = max(at, b)
    return "".join(parts) + text[at:]


def mask_secrets(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """``docs`` with secrets masked; ``n_chars``, if there, counts the new text."""
    def run(batches):
        for batch in T.slices(batches):
            old = batch.column("text").to_pylist()
            new = [mask_text(t, ratio) if t else t for t in old]
            if new != old:
                names = batch.schema.names
                batch = batch.set_column(names.index("text"), batch.schema.field("text"),
                                         pa.array(new, batch.schema.field("text").type))
                if "n_chars" in names:
                    kind = batch.schema.field("n_chars")
                    sizes = [n if a == b else len(b) for a, b, n in
                             zip(old, new, batch.column("n_chars").to_pylist())]
                    batch = batch.set_column(names.index("n_chars"), kind, pa.array(sizes, kind.type))
            yield batch
    return docs.mapInArrow(run, docs.schema)
