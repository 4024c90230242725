"""Token totals by source, language and tokenizer, kept up to date by deltas.

Totals are sums, so a change of the corpus is the signed sum of what it adds
and what it takes away: an insert adds a document's counts, a delete subtracts
them, a revision does both. Each batch of changes is reduced to one small
table of signed sums and committed under the batch's id. Committing an id
again changes nothing, so a batch can be retried after any failure, and
batches may be committed in any order or at the same time.

Null sources and languages form groups of their own; a null or empty text
counts as a document without tokens. A group whose sums are all zero is gone.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medalytics.llm import text as T
from medalytics.llm.bpe import default_folder, encoder

TOKENIZERS = ("byte_bpe_50k", "byte_bpe_multi_50k")
GROUP = ["source", "lang", "tokenizer"]
SUMS = ["n_docs", "n_tokens"]
DELTA_SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_tokens long"


def _count(batches: Iterator[pa.RecordBatch], folder: str, names: Sequence[str]) -> Iterator[pa.RecordBatch]:
    for batch in T.slices(batches):
        texts = batch.column("text").to_pylist()
        for name in names:
            encode = encoder(folder, name).encode
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "source": batch.column("source"),
                "lang": batch.column("lang"), "tokenizer": pa.array([name] * len(texts)),
                "n_tokens": pa.array([len(encode(t)) // 4 for t in texts], pa.int64())})


def count_tokens(docs: DataFrame, tokenizers: Sequence[str] = TOKENIZERS,
                 folder: str | None = None) -> DataFrame:
    """(doc_id, source, lang, tokenizer, n_tokens) of every document and tokenizer."""
    run = partial(_count, folder=folder or default_folder(), names=tuple(tokenizers))
    return docs.select("doc_id", "source", "lang", "text").mapInArrow(
        run, "doc_id long, source string, lang string, tokenizer string, n_tokens long")


def signed_totals(added: DataFrame | None = None, removed: DataFrame | None = None) -> DataFrame:
    """Signed sums of a batch from the counts it adds and those it takes away.

    Both are tables as ``count_tokens`` returns them. A revised document
    stands in ``removed`` with its old count and in ``added`` with its new one.
    """
    parts = [counts.select(*GROUP, F.lit(sign).alias("n_docs"), (sign * F.col("n_tokens")).alias("n_tokens"))
             for counts, sign in ((added, 1), (removed, -1)) if counts is not None]
    if not parts:
        raise ValueError("a batch needs added or removed counts")
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return _sum(rows)


def _sum(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*GROUP).agg(*(F.sum(c).cast("long").alias(c) for c in SUMS)).where(
        "n_docs != 0 or n_tokens != 0")


class TokenLedger:
    """Committed batches of signed totals under one shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _path(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def is_committed(self, batch_id: str) -> bool:
        path, fs = self._path(f"commits/{quote(batch_id, safe='')}.json")
        return fs.exists(path)

    def commit(self, batch_id: str, added: DataFrame | None = None,
               removed: DataFrame | None = None) -> bool:
        """Add a batch to the totals once; False if its id is already committed.

        The sums are written to a fresh folder first, then the record that names
        the folder. The record is written in full before it is moved to its place,
        and never over another one: a run stopped at any point can be repeated, and
        of two writers of one batch one wins.
        """
        if self.is_committed(batch_id):
            return False
        folder = f"deltas/{uuid.uuid4().hex}"
        signed_totals(added, removed).coalesce(1).write.parquet(f"{self.root}/{folder}")
        record, fs = self._path(f"pending/{uuid.uuid4().hex}.json")
        out = fs.create(record, False)
        out.write(bytearray(json.dumps({"batch": batch_id, "folder": folder}).encode()))
        out.close()
        return self._move(record, f"commits/{quote(batch_id, safe='')}.json")

    def _move(self, record, name: str) -> bool:
        """Move a written record to ``name``; False if there is one already."""
        path, fs = self._path(name)
        fs.mkdirs(path.getParent())
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        context = hadoop.FileContext.getFileContext(path.toUri(), self.spark._jsc.hadoopConfiguration())
        keep_existing = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
        try:
            context.rename(record, path, keep_existing)
        except Exception:
            if fs.exists(path):
                return False
            raise
        return True

    def totals(self) -> DataFrame:
        """Current (source, lang, tokenizer, n_docs, n_tokens)."""
        path, fs = self._path("commits")
        if not fs.exists(path) or not len(fs.listStatus(path)):
            return self.spark.createDataFrame([], DELTA_SCHEMA)
        records = self.spark.read.schema("batch string, folder string").json(f"{self.root}/commits")
        folders = [f"{self.root}/{r.folder}" for r in records.select("folder").collect()]
        return _sum(self.spark.read.schema(DELTA_SCHEMA).parquet(*folders))
