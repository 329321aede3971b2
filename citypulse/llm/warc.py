"""Web archives of Zstandard-compressed WARC records: writing and reading.

An archive starts with a skippable frame that holds the compression dictionary; then each record
is one frame, so a record can be read without those before it. Pages with equal payloads are stored
once; the others are revisit records that point to it.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
MIN_SHARED_BYTES = 1000
DICTIONARY_BYTES = 64 * 1024
BLOCK_BYTES = 4 << 20
NO_DATE = "1970-01-01T00:00:00Z"
READ_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
               "payload_digest string, payload binary")


def mark_revisits(pages: DataFrame, min_shared_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """(page_id, url, payload, digest, refers_to): what each page's record will hold.

    Of equal payloads of at least ``min_shared_bytes`` the one with the largest page_id is stored
    and refers_to names it in the others. Shorter payloads are always stored. A null html is an
    empty payload. Rows that share the largest page_id are all stored.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    owners = (rows.where(F.length("payload") >= min_shared_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("owner"), F.count("*").alias("n")).where("n > 1").select("digest", "owner"))
    return rows.join(owners, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.expr("if(page_id = owner, null, owner)").alias("refers_to"))


def write_archives(pages: DataFrame, path: str, date: str = NO_DATE) -> None:
    """Write one WARC record per page into the new folder ``path``, one archive per task.

    Spark's text writer stores the bytes, so any file system that Spark knows will do. It ends each
    block with a line feed, which the format allows for: a block's last frame is a skippable one
    whose only byte is that line feed.
    """
    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor, parts, size = None, [], 0
        for batch in batches:
            rows = batch.to_pylist()
            if compressor is None and rows:
                dictionary = _train([r["payload"] for r in rows])
                compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
                if dictionary:
                    parts.append(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary.as_bytes())
            for row in rows:
                parts.append(compressor.compress(record(row, date)))
                size += len(parts[-1])
                if size >= BLOCK_BYTES:
                    yield _block(parts)
                    parts, size = [], 0
        if parts:
            yield _block(parts)

    blocks = mark_revisits(pages).mapInArrow(archive, "block binary")
    blocks.select(F.col("block").cast("string").alias("value")).write.text(path, lineSep="\n")


def _train(payloads: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from a task's first pages; None if they are too few or too short for one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [p[:8192] for p in payloads[:1000] if p])
    except (zstandard.ZstdError, ValueError):
        return None


def _block(parts: list[bytes]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([b"".join(parts) + struct.pack("<II", SKIPPABLE[0], 1)], pa.binary())], ["block"])


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(row: dict, date: str = NO_DATE) -> bytes:
    """One WARC record, headers and payload, uncompressed."""
    revisit = row["refers_to"] is not None
    payload = b"" if revisit else row["payload"]
    headers = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _name(row["page_id"])),
               ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{row['digest']}"),
               ("X-Payload-Length", str(len(row["payload"])))]
    if row["url"] is not None:
        headers.append(("WARC-Target-URI", quote(row["url"], safe="!#$&'()*+,/:;=?@[]~%")))
    if revisit:
        headers += [("WARC-Refers-To", _name(row["refers_to"])),
                    ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    headers += [("Content-Type", "text/html;charset=utf-8"), ("Content-Length", str(len(payload)))]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n").encode() + payload + b"\r\n\r\n"


def frames(data: bytes) -> Iterator[bytes]:
    """The content of each compressed frame, with the dictionary of the leading skippable frame."""
    view, at, decompressor = memoryview(data), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        if len(view) - at < 8:
            raise ValueError(f"archive cut off at byte {at}")
        magic, length = struct.unpack_from("<II", view, at)
        if magic in SKIPPABLE:
            if at + 8 + length > len(view):
                raise ValueError(f"skippable frame cut off at byte {at}")
            if magic == DICTIONARY_MAGIC and at == 0:
                dictionary = bytes(view[8:8 + length])
                if dictionary.startswith(zstandard.FRAME_HEADER):  # the format allows a compressed dictionary
                    dictionary = decompressor.decompressobj().decompress(dictionary)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
            at += 8 + length
            continue
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("last frame cut off")
            piece = view[at:at + 16384]
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(parts)


def parse_record(data: bytes) -> dict:
    """Headers and payload of one record; raises ValueError if a header, length or digest is wrong."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    headers = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}
    length = headers.get("content-length", "")
    if not gap or not version.startswith("WARC/1.") or not length.isdigit():
        raise ValueError(f"not a WARC record: {data[:80]!r}")
    payload = rest[:int(length)]
    if len(payload) != int(length) or rest[int(length):] != b"\r\n\r\n":
        raise ValueError(f"{headers.get('warc-record-id')}: length is not {length}")
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if headers.get("warc-type") == "response" and digest and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"{headers.get('warc-record-id')}: payload does not match its digest")
    return headers | {"payload": payload, "digest": digest}


def _page(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of all archives in ``path``; a damaged archive raises an error.

    Returns page_id, url, record_type, refers_to, payload_bytes and payload_digest of the full
    payload, and payload, which is empty in revisit records.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows: list[tuple] = []
                size = 0
                for frame in frames(content.as_py()):
                    found = parse_record(frame)
                    rows.append((_page(found.get("warc-record-id")), found.get("warc-target-uri"), found["warc-type"],
                                 _page(found.get("warc-refers-to")),
                                 int(found.get("x-payload-length", len(found["payload"]))), found["digest"], found["payload"]))
                    size += len(frame)
                    if size >= BLOCK_BYTES:
                        yield table(rows)
                        rows, size = [], 0
                yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 7, kinds)],
                               [c.split(" ")[0] for c in READ_SCHEMA.split(", ")])

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, READ_SCHEMA)
