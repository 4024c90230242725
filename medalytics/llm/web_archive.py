"""Web archives in seekable Zstandard bundles.

Each task writes its pages as WARC records. Records are grouped into frames
that decompress on their own, and a table at the end of the file gives the
size of every frame, so a reader can jump to one record. An index maps each
record to its file, frame and place in the frame.

Pages with equal payloads are stored once: the one with the largest id is a
response, the others are revisits that refer to it. A null page is empty. Rows
that repeat the largest id, and rows without an id whose payload no page with
an id has, are responses. Files of failed attempts are in no index and are
never read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medalytics.llm import text as T
from medalytics.session import new_run_dir

FRAME_BYTES = 512_000
#: Payloads shorter than this are stored again each time.
MIN_REVISIT_BYTES = 0
#: Markers and entry layout of the seek table, as the seekable format defines them.
TABLE_FRAME, TABLE_END = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id long, file string, frame int, position long, length long"
PAGES = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


class BundleWriter:
    """Writes records into frames and ends the file with their seek table."""

    def __init__(self, stream, frame_bytes: int = FRAME_BYTES):
        self.stream, self.frame_bytes = stream, frame_bytes
        self.packer = zstandard.ZstdCompressor(level=3)
        self.sizes: list[tuple[int, int]] = []
        self.open = bytearray()

    def add(self, record: bytes) -> tuple[int, int]:
        """The frame of the record and its place there."""
        place = len(self.sizes), len(self.open)
        self.open += record
        if len(self.open) >= self.frame_bytes:
            self._end_frame()
        return place

    def _end_frame(self) -> None:
        frame = self.packer.compress(bytes(self.open))
        self.stream.write(frame)
        self.sizes.append((len(frame), len(self.open)))
        self.open = bytearray()

    def close(self) -> None:
        if self.open:
            self._end_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes)
        table += struct.pack("<IBI", len(self.sizes), 0, TABLE_END)
        self.stream.write(struct.pack("<II", TABLE_FRAME, len(table)) + table)
        self.stream.close()


def frame_table(stream) -> list[tuple[int, int]]:
    """(position, compressed size) of every frame, read from the end of a bundle."""
    stream.seek(stream.size() - 9)
    count, _, mark = struct.unpack("<IBI", stream.read(9))
    if mark != TABLE_END:
        raise ValueError("no seek table at the end of the file")
    stream.seek(stream.size() - 9 - 8 * count)
    sizes = [a for a, _ in struct.iter_unpack("<II", stream.read(8 * count))]
    starts = [0]
    for size in sizes:
        starts.append(starts[-1] + size)
    return list(zip(starts, sizes))


def read_frame(stream, place: tuple[int, int]) -> bytes:
    stream.seek(place[0])
    return zstandard.ZstdDecompressor().decompress(stream.read(place[1]))


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def to_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP header but not the payload."""
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "") or f"urn:page:{page_id}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    kind = "response" if refers_to is None else "revisit"
    head = [f"WARC/1.1\r\nWARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Target-URI: {uri}", "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{_digest(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head[1:1] = [f"WARC-Refers-To: <urn:page:{refers_to}>",
                     "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(raw: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in raw.decode().split("\r\n")[1:])


def parse_record(data: bytes, start: int = 0) -> tuple[dict[str, str], bytes, bytes, int]:
    """WARC headers, HTTP header, payload and end of the record at ``start``."""
    body = data.index(b"\r\n\r\n", start) + 4
    head = _headers(data[start:body - 4])
    end = body + int(head["Content-Length"])
    http, _, payload = data[body:end].partition(b"\r\n\r\n")
    return head, http, payload, end + 4


def _write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    writer = None
    for batch in T.slices(batches, "html"):
        if writer is None:
            files, path = FileSystem.from_uri(folder)
            files.create_dir(path, recursive=True)
            name = f"{uuid.uuid4().hex}.warc.zst"
            writer = BundleWriter(files.open_output_stream(f"{path}/{name}", compression=None))
        rows = []
        for page_id, url, html, refers in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
            record = to_record(page_id, url, (html or "").encode(), refers)
            rows.append((page_id, f"{folder}/{name}", *writer.add(record), len(record)))
        kinds = (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64())
        names = ("page_id", "file", "frame", "position", "length")
        yield pa.record_batch({c: pa.array(v, k) for c, k, v in zip(names, kinds, zip(*rows))})
    if writer is not None:
        writer.close()


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write every page under ``folder`` (a URI or an absolute path); return the index."""
    page = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    page = page.withColumn("digest", F.sha1(F.encode("html", "utf-8")))
    newest = page.groupBy("digest").agg(F.max("page_id").alias("newest")).withColumnRenamed("digest", "of")
    other = (~F.col("newest").eqNullSafe(F.col("page_id"))) & (F.octet_length("html") >= min_revisit_bytes)
    rows = page.join(newest, page["digest"] == newest["of"]).select(
        "page_id", "url", "html", F.when(other, F.col("newest")).alias("refers_to"))
    rows.mapInArrow(partial(_write, folder=f"{folder}/bundles"), INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, frame in zip(batch.column("file").to_pylist(), batch.column("frame").to_pylist()):
            files, path = FileSystem.from_uri(name)
            with files.open_input_file(path) as stream:
                data = read_frame(stream, frame_table(stream)[frame])
            rows, at = [], 0
            while at < len(data):
                head, http, payload, at = parse_record(data, at)
                size = int(_headers(http)["Content-Length"])
                digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                if head["WARC-Type"] == "response" and (len(payload), _digest(payload)) != (size, digest):
                    raise ValueError(f"damaged record {head['WARC-Record-ID']} in {name}")
                ids = [head.get(k, "")[len("<urn:page:"):-1] for k in ("WARC-Record-ID", "WARC-Refers-To")]
                rows.append((int(ids[0]) if ids[0] else None, size, digest, head["WARC-Type"],
                             int(ids[1]) if ids[1] else None))
            names = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            yield pa.record_batch({c: pa.array(v, k) for c, k, v in zip(names, kinds, zip(*rows))})


def read_archive(index: DataFrame) -> DataFrame:
    """One row per record of all indexed bundles, each payload checked by its digest."""
    return index.select("file", "frame").distinct().mapInArrow(_read, PAGES)


def read_page(index: DataFrame, page_id: int) -> bytes | None:
    """The payload of one page, by a single seek; a revisit leads to its response."""
    place = index.where(F.col("page_id") == page_id).first()
    if place is None:
        return None
    files, path = FileSystem.from_uri(place["file"])
    with files.open_input_file(path) as stream:
        head, _, payload, _ = parse_record(read_frame(stream, frame_table(stream)[place["frame"]]), place["position"])
    if head["WARC-Type"] == "revisit":
        return read_page(index, int(head["WARC-Refers-To"][len("<urn:page:"):-1]))
    return payload


def archive_folder(spark) -> str:
    """A new folder for an archive under the session's shared work folder."""
    return new_run_dir(spark, "archive")
