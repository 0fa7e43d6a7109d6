"""WARC archives as seekable Zstandard bundles.

Records are grouped into frames that are compressed on their own; a table of
frame sizes closes each file (the Zstandard seekable format, which other tools
skip). An index maps each page to its file, frame and offset in the frame, so one
record can be read without the rest.

Pages with equal payloads are written once: the smallest page_id is a
``response``, the others are ``revisit`` records that refer to it. Of rows that
share both the payload and that id, each is a response. A null html is an empty
payload. A page without an id revisits one that has an id, and is a response if
there is none.

Tasks write files themselves, under names never used twice, through Arrow's file
systems (local or mounted folders, HDFS, S3, ...). Files of lost tasks are in no
index and can be deleted.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.tables import read_table, stored
from tickwise.session import new_run_dir

#: Payloads of fewer bytes are always written, as a reference would not be shorter.
LEAST_SHARED = 0
FRAME_BYTES = 1 << 20
FILE_BYTES = 256 << 20
#: A task reads about this many frames, or fewer to keep all cores busy.
TASK_FRAMES = 256
CRAWLED = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "page_id long, file string, frame int, offset int"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"

_SKIPPED, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1


def _file_system(uri: str):
    from pyarrow.fs import FileSystem

    return FileSystem.from_uri(re.sub("^file:/*", "file:///", uri))


class _Bundle:
    """Writes one file: frames of records, then the table of frames."""

    def __init__(self, folder: str):
        self.uri = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        files, path = _file_system(self.uri)
        self.out, self.frames, self.held, self.size, self.written = files.open_output_stream(path, compression=None), [], [], 0, 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Frame and offset in it of the record."""
        if self.held and self.size + len(record) > FRAME_BYTES:
            self._end_frame()
        self.held.append(record)
        self.size += len(record)
        return len(self.frames), self.size - len(record)

    def _end_frame(self) -> None:
        import zstandard

        packed = zstandard.ZstdCompressor(level=3).compress(b"".join(self.held))
        self.out.write(packed)
        self.frames.append((len(packed), self.size))
        self.written += len(packed)
        self.held, self.size = [], 0

    def close(self) -> None:
        if self.held:
            self._end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames) + struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPED, len(table)) + table)
        self.out.close()


def _page(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, sha1: bytes, refers_to: int | None, date: str) -> bytes:
    """A WARC record of an HTTP response; with ``refers_to``, its headers alone."""
    revisit = refers_to is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += b"" if revisit else payload
    headers = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _page(page_id)), ("WARC-Date", date),
               ("WARC-Target-URI", quote(url or "", safe=";/?:@&=+$,#%[]!'()*~")),
               ("WARC-Payload-Digest", f"sha1:{base64.b32encode(sha1).decode()}"),
               *([("WARC-Refers-To", _page(refers_to)), ("WARC-Profile", PROFILE)] if revisit else []),
               ("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers).encode() + b"\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes, at: int) -> tuple[dict[str, str], int]:
    end = data.index(b"\r\n\r\n", at)
    lines = data[at:end].decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + 4


def parsed(data: bytes, at: int) -> tuple:
    """The record at an offset, as a row of ``RECORDS``. A damaged payload is an error."""
    warc, block = _headers(data, at)
    http, start = _headers(data, block)
    payload = data[start:block + int(warc["Content-Length"])]
    number = lambda name: int(warc[name][10:-1]) if warc.get(name, "")[10:-1] else None
    digest, kind = warc["WARC-Payload-Digest"].removeprefix("sha1:"), warc["WARC-Type"]
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload: {warc['WARC-Record-ID']}")
    return (number("WARC-Record-ID"), warc["WARC-Target-URI"], int(http["Content-Length"]), digest, kind,
            number("WARC-Refers-To"), payload if kind == "response" else None)


def write_bundles(pages: DataFrame, folder: str, date: str = CRAWLED) -> DataFrame:
    """Write ``pages`` (page_id, url, html) under ``folder`` and return the index of its records."""
    digested = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    digested = digested.withColumn("digest", F.sha1("html"))
    first = digested.groupBy("digest").agg(F.min("page_id").alias("first"))
    refers_to = F.when((F.octet_length("html") >= LEAST_SHARED) & ~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    rows = digested.join(first, "digest").select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            index = []
            for page_id, url, html, digest, refers_to in zip(*batch.columns):
                if bundle and bundle.written >= FILE_BYTES:
                    bundle.close()
                    bundle = None
                bundle = bundle or _Bundle(folder)
                at = bundle.add(record(page_id.as_py(), url.as_py(), html.as_buffer().to_pybytes(), bytes.fromhex(digest.as_py()), refers_to.as_py(), date))
                index.append((page_id.as_py(), bundle.uri, *at))
            columns = list(zip(*index)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int32(), pa.int32()))],
                                             names=["page_id", "file", "frame", "offset"])
        if bundle:
            bundle.close()

    return stored(rows.mapInArrow(write, INDEX), "warc-index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` lists (all of a bundle's, or a few looked up), as ``RECORDS``.

    Only their frames are read, and each frame once.
    """
    # The shuffle carries offsets alone; by its size, Spark would have one task read all archives.
    n_frames = index.select("file", "frame").distinct().count()
    tasks = max(1, min(n_frames, max(2 * index.sparkSession.sparkContext.defaultParallelism, n_frames // TASK_FRAMES)))
    frames = index.repartition(tasks, "file", "frame").groupBy("file", "frame").agg(F.collect_list("offset").alias("offsets"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        unpack, name, source, starts = zstandard.ZstdDecompressor(), None, None, []
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
        for batch in batches:
            for file, frame, offsets in zip(*(c.to_pylist() for c in batch.columns)):
                if file != name:
                    files, path = _file_system(file)
                    name, source = file, files.open_input_file(path)
                    starts = _frame_starts(source)
                source.seek(starts[frame])
                data = unpack.decompress(source.read(starts[frame + 1] - starts[frame]))
                rows = [parsed(data, at) for at in offsets]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=[part.split()[0] for part in RECORDS.split(", ")])

    return frames.sortWithinPartitions("file", "frame").mapInArrow(read, RECORDS)


def _frame_starts(source) -> list[int]:
    """Where each frame starts, and where the last one ends, by the table at the file's end."""
    size = source.size()
    source.seek(size - 9)
    n, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != _SEEKABLE:
        raise ValueError("no table of frames at the file's end")
    source.seek(size - 9 - 8 * n)
    starts = [0]
    for packed, _ in struct.iter_unpack("<II", source.read(8 * n)):
        starts.append(starts[-1] + packed)
    return starts


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ``pages`` as bundles, read them back and describe each record."""
    index = write_bundles(read_table(spark, folder, "pages"), new_run_dir(spark, "warc"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
