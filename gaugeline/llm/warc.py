"""Write and read web archives compressed with Zstandard.

An archive starts with a skippable frame that holds a dictionary; after it
comes one compressed frame per record.  The reader loads the dictionary,
decodes frame by frame and checks every record's header and lengths.
Archives live wherever both the driver and the executors can reach them;
files are opened through Arrow's file systems, so any supported URI works.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.text import whole

VERSION = b"WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REQUIRED = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")

DICTIONARY_FRAME = 0x184D2A5D
FRAME = 0xFD2FB528
DICTIONARY_BYTES = 64 << 10
#: Payload bytes at the start of an archive that its dictionary is made from.
TRAINING_BYTES = 4 << 20
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 20


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def record(headers: dict[str, object], block: bytes) -> bytes:
    lines = b"".join(f"{k}: {v}\r\n".encode() for k, v in headers.items() if v is not None)
    return b"%s\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n" % (VERSION, lines, len(block), block)


def page_record(page: dict, date: str) -> bytes:
    """A response with its page, or a revisit that points to the page's first response."""
    revisit = page["refers_to"] is not None
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page['id'] is None else page['id']}>",
        "WARC-Date": date,
        # Line ends in an address would end the header.
        "WARC-Target-URI": " ".join(page["url"].split()) if page["url"] else None,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "X-Payload-Length": page["bytes"],
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": f"<urn:page:{page['refers_to']}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    return record(headers, HTTP_HEAD if revisit else HTTP_HEAD + page["payload"])


def dictionary(samples: list[bytes]):
    """A dictionary for records like ``samples``; with too few to learn from, their text itself."""
    import zstandard

    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archive(records: Iterator[bytes], out: BinaryIO) -> tuple[int, int]:
    """Write records until the archive is full; returns how many, and the bytes written."""
    import zstandard

    first, size = [], 0
    for one in records:
        first.append(one)
        size += len(one)
        if size >= TRAINING_BYTES:
            break
    learned = dictionary(first)
    raw = learned.as_bytes()
    out.write(struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw)
    compressor = zstandard.ZstdCompressor(dict_data=learned, write_content_size=True, write_checksum=True)
    count, written = 0, len(raw) + 8

    def put(one: bytes) -> None:
        nonlocal count, written
        frame = compressor.compress(one)
        out.write(frame)
        count, written = count + 1, written + len(frame)

    for one in first:
        put(one)
    while written < ARCHIVE_BYTES and (one := next(records, None)) is not None:
        put(one)
    return count, written


def frames(source: BinaryIO) -> Iterator[bytes]:
    """Decoded frames of an archive, in order."""
    import zstandard

    head = source.read(8)
    if len(head) == 8 and struct.unpack("<II", head)[0] == DICTIONARY_FRAME:
        raw = source.read(struct.unpack("<II", head)[1])
        if raw[:4] == struct.pack("<I", FRAME):  # the dictionary may be compressed itself
            raw = zstandard.ZstdDecompressor().decompress(raw)
        decompressor, rest = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw)), b""
    else:
        decompressor, rest = zstandard.ZstdDecompressor(), head
    while rest or (rest := source.read(READ_BYTES)):
        frame, parts = decompressor.decompressobj(), []
        while True:
            parts.append(frame.decompress(rest))
            if frame.eof:
                rest = frame.unused_data
                break
            if not (rest := source.read(READ_BYTES)):
                raise ValueError("the archive ends inside a frame")
        yield b"".join(parts)


def parse(one: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and block of a record; raises ValueError where it breaks the format."""
    head, found, rest = one.partition(b"\r\n\r\n")
    lines = head.split(b"\r\n")
    if not found or not lines[0].startswith(b"WARC/1."):
        raise ValueError("not a WARC record")
    headers = {}
    for line in lines[1:]:
        name, colon, value = line.decode().partition(":")
        if not colon:
            raise ValueError(f"header line without a colon: {line[:80]!r}")
        headers[name.strip()] = value.strip()
    if missing := [name for name in REQUIRED if name not in headers]:
        raise ValueError(f"missing header fields: {', '.join(missing)}")
    if len(rest) != int(headers["Content-Length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"Content-Length is {headers['Content-Length']}, the block has {len(rest) - 4} bytes")
    return headers, rest[:-4]


def page_row(headers: dict[str, str], block: bytes) -> dict:
    """What a page's record says, its payload checked against digest and length."""
    number = lambda field: int(n) if (n := headers.get(field, "").removeprefix("<urn:page:").removesuffix(">")) else None
    payload = block.partition(b"\r\n\r\n")[2]
    digest, length = headers["WARC-Payload-Digest"].removeprefix("sha256:"), int(headers["X-Payload-Length"])
    if headers["WARC-Type"] == "response" and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} doesn't match its digest")
    return {
        "page_id": number("WARC-Record-ID"), "url": headers.get("WARC-Target-URI"), "record_type": headers["WARC-Type"],
        "payload_bytes": length, "payload_digest": digest, "refers_to": number("WARC-Refers-To"),
        "payload": payload if headers["WARC-Type"] == "response" else None,
    }


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = 100,
    date: str = "2026-01-01T00:00:00Z",
) -> DataFrame:
    """Write each page as a record into archives under ``folder``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the smallest id carries the payload and the others refer to it.  A
    missing payload counts as empty; pages without an id always carry their
    own payload.  Returns the archives written (``path``,
    ``records``, ``bytes``), which must be computed exactly once: write it to
    a table and read the paths from there.  A task that is run again writes a
    new file, and only files in the result count.
    """
    payload = whole(F.col(payload_col))
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("bytes"), F.sha2(payload, 256).alias("digest"),
    )
    firsts = (
        rows.where(F.col("bytes") >= min_revisit_bytes)
        .groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .where(F.col("first") < F.col("last")).select("digest", "first")
    )
    joined = rows.join(firsts, "digest", "left").withColumn("refers_to", F.when(F.col("id") != F.col("first"), F.col("first")))
    records = joined.select(
        "id", "url", "bytes", "digest", "refers_to", F.when(F.col("refers_to").isNull(), F.col("payload").cast("binary")).alias("payload")
    )

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        system.create_dir(root, recursive=True)
        waiting = (page_record(page, date) for batch in batches for k in range(len(batch)) for page in batch.slice(k, 1).to_pylist())
        while (first := next(waiting, None)) is not None:
            name = f"{root}/{uuid.uuid4().hex}.warc.zst"
            with system.open_output_stream(name) as out:
                count, size = write_archive(chain([first], waiting), out)
            yield pa.RecordBatch.from_pylist([{"path": name, "records": count, "bytes": size}])

    return records.mapInArrow(write, "path string, records bigint, bytes bigint")


PAGE = "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint, payload binary"


def read_archives(archives: DataFrame, folder: str, *, payloads: bool = True) -> DataFrame:
    """Read page records back from the archives that ``archives`` lists by ``path``.

    One task reads an archive from start to end and holds one record at a
    time.  A damaged archive raises ValueError.  ``payloads`` false leaves
    the payload column empty once it has been checked.
    """
    fields = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
    ])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = open_folder(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                with system.open_input_stream(path) as source:
                    for one in frames(source):
                        row = page_row(*parse(one))
                        rows.append(row if payloads else row | {"payload": None})
                        size += len(one) if payloads else 200
                        if size >= READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, fields)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, fields)

    return archives.select("path").repartition("path").mapInArrow(read, PAGE)
