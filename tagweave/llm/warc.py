"""WARC archives as seekable Zstandard bundles.

Records are grouped into independent frames, and each archive ends with a seek table in
the public seekable format: a skippable frame that lists the sizes of all frames.  The
manifest maps each record to its archive, frame and place within the frame, so one record
is read by decompressing one frame.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, functions as F

from tagweave.llm.textbatch import texts

FRAME_BYTES = 1 << 20
ARCHIVE_BYTES = 256 << 20
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

MANIFEST = "id bigint, archive string, frame int, place bigint, size bigint"
RECORDS = ("id bigint, payload binary, payload_bytes bigint, payload_digest string, record_type string, "
           "refers_to bigint")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a shared folder, local or remote."""
    return fs.FileSystem.from_uri(uri)


def uri(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP head and leaves out the payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = head.encode() + (payload if refers_to is None else b"")
    fields = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
              f"WARC-Record-ID: {uri(page)}", "WARC-Date: 1970-01-01T00:00:00Z",
              f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', '', url or '')}",
              f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if refers_to is not None:
        fields += [f"WARC-Refers-To: {uri(refers_to)}",
                   "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    fields += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(fields).encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The values named in ``RECORDS``; sizes and digest are those of the full payload.

    A response's payload is measured and must agree with its headers; a revisit has no
    payload, so its headers count.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(x) if (x := fields.get(name, "")[10:-1]) else None
    size, digest = int(re.search(rb"Content-Length: (\d+)", http)[1]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response":
        named, size, digest = (size, digest), len(payload), payload_digest(payload)
        if named != (size, digest):
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} differs from its headers: {size} bytes, sha1:{digest}")
    return {"id": page("WARC-Record-ID"), "payload": payload, "payload_bytes": size, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To")}


class SeekableWriter:
    """Writes records in independent frames and, on close, the seek table."""

    def __init__(self, sink):
        self.sink, self.packer = sink, zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int]] = []
        self.open_records: list[bytes] = []
        self.place = self.size = 0

    def add(self, data: bytes) -> tuple[int, int, int]:
        """Frame, place in it and size of the record."""
        at = len(self.frames), self.place, len(data)
        self.open_records.append(data)
        self.place += len(data)
        if self.place >= FRAME_BYTES:
            self._end_frame()
        return at

    def _end_frame(self) -> None:
        if self.open_records:
            packed = self.packer.compress(b"".join(self.open_records))
            self.sink.write(packed)
            self.frames.append((len(packed), self.place))
            self.size += len(packed)
            self.open_records, self.place = [], 0

    def close(self) -> None:
        self._end_frame()
        table = b"".join(struct.pack("<II", *f) for f in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.sink.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.sink.close()


class SeekableReader:
    """Reads single frames of an archive by its seek table."""

    def __init__(self, source):
        self.source, end = source, source.size()
        source.seek(end - 9)
        count, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE:
            raise ValueError("the archive has no seek table")
        source.seek(end - 9 - 8 * count)
        sizes = struct.iter_unpack("<II", source.read(8 * count))
        self.starts, self.sizes = [0], []
        for packed, plain in sizes:
            self.starts.append(self.starts[-1] + packed)
            self.sizes.append(plain)
        self.last: tuple[int, bytes] = (-1, b"")

    def frame(self, number: int) -> bytes:
        if self.last[0] != number:
            self.source.seek(self.starts[number])
            packed = self.source.read(self.starts[number + 1] - self.starts[number])
            self.last = number, zstandard.ZstdDecompressor().decompress(packed, self.sizes[number])
        return self.last[1]


def first_copies(pages: DataFrame, id_col: str, body_col: str, min_bytes: int) -> DataFrame:
    """``(id, sha, refers_to)`` of each payload that a page with a smaller id has too, once per id."""
    digests = pages.select(F.col(id_col).alias("id"), sha_of(body_col).alias("sha"),
                           F.octet_length(F.coalesce(body_col, F.lit(""))).alias("n")).filter(F.col("n") >= min_bytes)
    groups = digests.groupBy("sha").agg(F.min("id").alias("refers_to"), F.count("*").alias("copies"))
    later = digests.join(groups.filter("copies > 1"), "sha").filter("id > refers_to")
    return later.select("id", "sha", "refers_to").distinct()


def sha_of(body: str) -> Column:
    return F.sha1(F.coalesce(body, F.lit("")).cast("binary"))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   body_col: str = "html", min_bytes: int = 0) -> DataFrame:
    """Write one record per page below ``folder`` and return the manifest.

    Of equal payloads of at least ``min_bytes`` bytes, the page with the smallest id is a
    response and the others revisit it.  A null payload is empty.  Repeated rows are written
    as often as they occur; those of a response are all responses.  The manifest must be
    stored before it is used: a task that runs again writes new archives, and only those
    that the stored manifest names count.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        writer, name = None, ""
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if writer is None:
                    name = f"{uuid.uuid4().hex}.warc.zst"
                    writer = SeekableWriter(store.open_output_stream(f"{path}/{name}", compression=None))
                out.append((row["id"], name, *writer.add(record(row["id"], row["url"], row["text"], row["refers_to"]))))
                if writer.size >= ARCHIVE_BYTES:
                    writer.close()
                    writer = None
            columns = zip(*out) if out else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array([*c], t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))],
                ["id", "archive", "frame", "place", "size"])
        if writer:
            writer.close()

    store, path = open_folder(folder)
    store.create_dir(path)
    bodies = texts(pages, id_col, body_col, F.col(url_col).alias("url"), sha_of(body_col).alias("sha"))
    copies = first_copies(pages, id_col, body_col, min_bytes)
    return bodies.join(copies, ["id", "sha"], "left").drop("sha").mapInArrow(run, MANIFEST)


def read_archives(manifest: DataFrame, folder: str, payload: bool = True) -> DataFrame:
    """Read the records that the manifest names; without ``payload`` its column is null.

    Rows are dealt out by archive and frame, and each frame is decompressed once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        name, reader = None, None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["archive"] != name:
                    name, reader = row["archive"], SeekableReader(store.open_input_file(f"{path}/{row['archive']}"))
                found = parse_record(reader.frame(row["frame"])[row["place"]:row["place"] + row["size"]])
                out.append(found if payload else found | {"payload": None})
            yield pa.RecordBatch.from_pylist(out, pa.schema(
                [("id", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                 ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]))

    return manifest.repartition("archive", "frame").sortWithinPartitions("archive", "frame", "place").mapInArrow(run, RECORDS)
