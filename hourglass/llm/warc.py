"""Web archives of records that share a Zstandard dictionary.

A dictionary is built from archived pages and stands at the head of every
archive in a skippable frame, so each file can be read on its own.  Each record
is a frame of its own and can be fetched by its offset.  Pages with equal
payloads are stored once; the others revisit the stored one.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.tables import settle
from hourglass.session import ship_package

_DICTIONARY_FRAME = 0x184D2A5D


def train_dictionary(pages: DataFrame, sample_pages: int = 200, sample_bytes: int = 16_384, size: int = 65_536) -> bytes:
    """A dictionary from a bounded sample: the first bytes of the ``sample_pages`` pages with the smallest hashes.

    Too few or too short pages give an empty dictionary; records are then
    compressed without one.
    """
    rows = (pages.where("length(html) > 0").select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(sample_pages))
    sample = (pages.join(F.broadcast(rows), "page_id", "left_semi")
              .select(F.encode(F.substring("html", 1, sample_bytes), "UTF-8").alias("html")).limit(sample_pages).collect())
    try:
        return zstandard.train_dictionary(size, [bytes(row.html) for row in sample]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One archive record; a revisit keeps the response's header, with the full length, and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = "" if page_id is None else page_id
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of a record, with its ``payload`` and ``payload_bytes``, the full payload's length."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    fields["payload"] = payload
    fields["payload_bytes"] = int(http.rpartition(b"Content-Length: ")[2])
    return fields


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Archive every row of ``pages`` (page_id, url, html) under ``folder``, on storage that all executors share.

    Returns the index: path, offset and size of each record, with its page_id.
    Only files in the index belong to the archive; a task that is run again
    writes a new file.  A null page counts as empty, and all empty pages have
    equal payloads.  Of equal payloads the smallest page_id is the response, as
    are further rows with that id and all rows without one.  No pages give no
    files.  Other columns are ignored.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    digest = F.sha1(F.encode("html", "UTF-8")).alias("digest")
    repeated = settle(pages.groupBy(digest).agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                      .where("n > 1").select("digest", "first"), "repeated_pages")
    revisits = (pages.select("page_id", digest).join(repeated, "digest").where("page_id != first")
                .select("page_id", "digest", F.col("first").alias("refers_to")).distinct())
    dictionary = train_dictionary(pages)
    # The tables do not say when a page was fetched, so records carry the time of archiving.
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=known)
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, out, at = f"{uuid.uuid4().hex}.warc.zst", None, 0
        for batch in batches:
            places = []
            for page, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    out = store.open_output_stream(f"{root}/{name}")
                    at = out.write(struct.pack("<II", _DICTIONARY_FRAME, len(dictionary)) + dictionary)
                frame = compressor.compress(make_record(page, url, html.encode("utf-8", "surrogatepass"), refers_to, date))
                places.append((f"{folder}/{name}", at, len(frame), page))
                at += out.write(frame)
            if places:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*places)], ["path", "offset", "size", "page_id"])
        if out is not None:
            out.close()

    ship_package(pages.sparkSession)
    return settle(pages.withColumn("digest", digest).join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")
                  .mapInArrow(write, "path string, offset long, size long, page_id long"), "archive_index")


def read_archives(index: DataFrame) -> DataFrame:
    """Read every archive that ``index`` names: page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload."""
    def read(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name) as file:
                    size = struct.unpack("<II", file.read(8))[1]
                    dictionary = file.read(size)
                    known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
                    records = []
                    for record in _records(file, zstandard.ZstdDecompressor(dict_data=known)):
                        records.append(_row(parse_record(record)))
                        if len(records) == 200:
                            yield pa.RecordBatch.from_pylist(records, _ROW)
                            records = []
                    yield pa.RecordBatch.from_pylist(records, _ROW)

    ship_package(index.sparkSession)
    files = index.select("path").distinct()
    return files.repartition(max(1, files.count())).mapInArrow(read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
                                  "refers_to long, payload binary")


_ROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                  ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def _page(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").rpartition(":")[2]
    return int(number) if number else None


def _row(fields: dict) -> dict:
    return {"page_id": _page(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "payload_bytes": fields["payload_bytes"],
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "record_type": fields["WARC-Type"],
            "refers_to": _page(fields.get("WARC-Refers-To")), "payload": fields["payload"]}


def _records(file: io.RawIOBase, decompressor: zstandard.ZstdDecompressor):
    """The decompressed records of an open archive, one frame each."""
    rest = b""
    while True:
        frame, record = decompressor.decompressobj(), []
        while not frame.eof:
            chunk = rest or file.read(1 << 20)
            if not chunk:
                return
            record.append(frame.decompress(chunk))
            rest = frame.unused_data if frame.eof else b""
        yield b"".join(record)
