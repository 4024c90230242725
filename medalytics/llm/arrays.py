"""Counted keys gathered in shards, and sorted arrays that workers map into memory."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem, copy_files

#: Rows that carry a shard's packed columns, or a note under shard -1.
ROWS = "shard int, kind string, blob binary"


def shard_of(h: np.ndarray, shards: int) -> np.ndarray:
    """Shards are ranges of hashes, so sorted hashes have sorted shards."""
    return ((h >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def add_up(keys: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Sort by the keys, first one foremost, and add the counts of equal ones."""
    order = np.lexsort(keys[::-1])
    keys = [k[order] for k in keys]
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    at = np.flatnonzero(new)
    return [k[at] for k in keys], np.add.reduceat(counts[order], at) if len(at) else counts[:0]


def packed(kind: str, shards: int, keys: list[np.ndarray], counts: np.ndarray) -> pa.RecordBatch:
    """One row per shard with the compressed columns of its part."""
    cuts = np.searchsorted(shard_of(keys[0], shards), np.arange(shards + 1))
    filled = np.flatnonzero(np.diff(cuts))
    packer = zstandard.ZstdCompressor(level=1)
    blobs = [packer.compress(b"".join([*(k[cuts[i]:cuts[i + 1]].tobytes() for k in keys),
                                       counts[cuts[i]:cuts[i + 1]].astype("<i8").tobytes()])) for i in filled]
    return pa.record_batch({"shard": pa.array(filled, pa.int32()), "kind": pa.array([kind] * len(filled), pa.string()),
                            "blob": pa.array(blobs, pa.binary())})


def by_shard(batches: Iterator[pa.RecordBatch], columns: int):
    """(shard, its columns) one after another; rows of shard -1 pass as they are."""
    current, parts = None, []

    def joined():
        return [np.concatenate([p[i] for p in parts]) for i in range(columns)]

    for batch in batches:
        for shard, kind, blob in zip(*(batch.column(c).to_pylist() for c in ("shard", "kind", "blob"))):
            if shard < 0:
                yield None, (kind, blob)
                continue
            if shard != current and parts:
                yield current, joined()
                parts = []
            current = shard
            parts.append(np.frombuffer(zstandard.ZstdDecompressor().decompress(blob), np.uint64).reshape(columns, -1))
    if parts:
        yield current, joined()


def save_array(folder: str, array: np.ndarray) -> str:
    name = f"{uuid.uuid4().hex}.npy"
    files, path = FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    data = io.BytesIO()
    np.save(data, array)
    with files.open_output_stream(f"{path}/{name}", compression=None) as out:
        out.write(data.getbuffer())
    return f"{folder}/{name}"


@lru_cache(None)
def mapped_array(name: str) -> np.ndarray:
    """An array file mapped into memory; one in a remote store is fetched once per worker."""
    files, path = FileSystem.from_uri(name)
    if not isinstance(files, LocalFileSystem):
        local = os.path.join(tempfile.mkdtemp(prefix="language-model-"), "array.npy")
        copy_files(name, local)
        path = local
    return np.load(path, mmap_mode="r")
