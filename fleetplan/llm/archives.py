"""WARC records in ZIP packages, read by ranges.

Each task writes one ZIP file with two stored (uncompressed) members: the
WARC records, and an index of their places. A reader parses the end of the
file and its central directory, ZIP64 fields included, finds the members and
the index, and then reads single records by their byte ranges; nothing is
extracted, and records of one large archive spread over many tasks.

Spark's own text writer puts the bytes down, so archives go to any store that
Spark writes to, and a lost task leaves no half archive. That writer ends each
row with a line feed, which is why every piece written here ends with one: a
record's, the index's, and a one-character comment at the end of the ZIP file.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplan.functions.joins import small
from fleetplan.llm.tables import new_folder

RECORDS, INDEX = "data/archive.warc", "indexes/index.cdxj"
LEAST_SHARED = 1000
RANGE_BYTES = 8 << 20
_MANY = 0xFFFFFFFF


def _record(row: dict, date: str) -> bytes:
    """One WARC/1.1 record: a response with its payload, or a revisit with the HTTP head alone."""
    payload, revisit = (row["html"] or "").encode(), row["refers_to"] is not None
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if revisit else head + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'' if row['page_id'] is None else row['page_id']}>", f"WARC-Date: {date}"]
    if row["url"]:
        lines.append("WARC-Target-URI: " + re.sub(r"[\r\n]", "%0A", row["url"]))
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{row['refers_to']}>"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _local_header(name: str, crc: int, size: int, later: bool) -> bytes:
    """``later``: sizes and checksum follow the data."""
    extra = struct.pack("<HHQQ", 1, 16, size, size)
    return struct.pack("<IHHHHHIIIHH", 0x04034B50, 45, 8 if later else 0, 0, 0, 0x21, crc, _MANY, _MANY, len(name), len(extra)) + name.encode() + extra


def _directory(members: list[tuple[str, int, int, int, bool]], at: int) -> bytes:
    entries = b""
    for name, crc, size, header, later in members:
        extra = struct.pack("<HHQQQ", 1, 24, size, size, header)
        entries += struct.pack("<IHHHHHHIIIHHHHHII", 0x02014B50, 45, 45, 8 if later else 0, 0, 0, 0x21, crc, _MANY, _MANY, len(name), len(extra), 0, 0, 0, 0, _MANY) + name.encode() + extra
    n, end = len(members), at + len(entries)
    entries += struct.pack("<IQHHIIQQQQ", 0x06064B50, 44, 45, 45, 0, 0, n, n, len(entries), at) + struct.pack("<IIQI", 0x07064B50, 0, end, 1)
    return entries + struct.pack("<IHHHHIIH", 0x06054B50, 0, 0, n, n, _MANY, _MANY, 1) + b"\n"


def _packed(date: str):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def piece(values: list[bytes]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([v[:-1] for v in values], pa.binary())], names=["value"])

        header = _local_header(RECORDS, 0, 0, True)
        crc, size, lead, index = 0, 0, header, [b"!cdxj\n"]
        for batch in batches:
            for i in range(0, len(batch), 256):
                values = []
                for row in batch.slice(i, 256).to_pylist():
                    record = _record(row, date)
                    index.append(json.dumps({"page": row["page_id"], "offset": size, "length": len(record)}).encode() + b"\n")
                    crc, size = zlib.crc32(record, crc), size + len(record)
                    values.append(lead + record)
                    lead = b""
                yield piece(values)
        if not size:  # a task without rows writes no archive
            return
        listed = b"".join(index)
        second = len(header) + size + 24
        after = struct.pack("<IIQQ", 0x08074B50, crc, size, size) + _local_header(INDEX, zlib.crc32(listed), len(listed), False)
        members = [(RECORDS, crc, size, 0, True), (INDEX, zlib.crc32(listed), len(listed), second, False)]
        yield piece([after + listed, _directory(members, len(header) + size + len(after) + len(listed))])

    return pack


def write_archives(pages: DataFrame, folder: str, date: datetime | None = None) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) into ZIP packages in a new ``folder``.

    Of the pages with one payload of ``LEAST_SHARED`` bytes or more, that with
    the largest id has the response, and others revisit it. Null html is an
    empty payload. A null id revisits, and is never revisited. Rows that repeat
    an id and its payload are alike: responses, if the id is the largest.
    """
    rows = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"))
    first = rows.where(F.octet_length("html") >= LEAST_SHARED).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
    first = small(first.where("n > 1 and first is not null").drop("n"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    rows = rows.join(first, "digest", "left").select("page_id", "url", "html", refers.alias("refers_to"))
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows.mapInArrow(_packed(stamp), "value binary").select(F.col("value").cast("string")).write.option("lineSep", "\n").text(folder)


def _open(path: str) -> pa.NativeFile:
    store, inside = fs.FileSystem.from_uri(re.sub(r"\Afile:/(?!//)", "file:///", path))
    return store.open_input_file(inside)


def members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Start and size of the data of each stored member of a ZIP file, from its directories alone."""
    size = file.size()
    tail = file.read_at(min(size, 22 + 0xFFFF), max(0, size - 22 - 0xFFFF))
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    n, length, at = struct.unpack_from("<HII", tail, end + 10)
    if _MANY in (length, at) or n == 0xFFFF:
        where = size - len(tail) + end - 20
        wide = struct.unpack_from("<Q", file.read_at(20, where), 8)[0]
        n, length, at = struct.unpack_from("<QQQ", file.read_at(56, wide), 32)
    entries, found, i = file.read_at(length, at), {}, 0
    for _ in range(n):
        method = struct.unpack_from("<H", entries, i + 10)[0]
        packed, plain, name, extra, comment = struct.unpack_from("<IIHHH", entries, i + 20)
        header = struct.unpack_from("<I", entries, i + 42)[0]
        title, j, stop = entries[i + 46 : i + 46 + name].decode(), i + 46 + name, i + 46 + name + extra
        while j < stop:
            kind, width = struct.unpack_from("<HH", entries, j)
            if kind == 1:  # ZIP64: the fields that did not fit, in this order
                values = iter(struct.unpack_from(f"<{width // 8}Q", entries, j + 4))
                plain, packed, header = (next(values) if x == _MANY else x for x in (plain, packed, header))
            j += 4 + width
        if method == 0:
            skip = sum(struct.unpack_from("<HH", file.read_at(30, header), 26))
            found[title] = header + 30 + skip, packed
        i = stop + comment
    return found


def _located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column("path").to_pylist():
            with _open(path) as file:
                found = members(file)
                start, _ = found[RECORDS]
                at, size = found[INDEX]
                lines = [json.loads(x) for x in file.read_at(size, at).splitlines()[1:]]
            starts = pa.array([start + x["offset"] for x in lines], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([path] * len(lines)), starts, pa.array([x["length"] for x in lines], pa.int64())], names=["path", "start", "length"])


def parse_record(record: bytes) -> dict:
    """The fields of one record; a damaged payload is an error."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page, refers = (re.fullmatch(r"<urn:page:(-?\d*)>", fields.get(k, "<urn:page:>"))[1] for k in ("WARC-Record-ID", "WARC-Refers-To"))
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of page {page} does not have its digest")
    return {
        "page_id": int(page) if page else None, "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"], "refers_to": int(refers) if refers else None,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": digest, "payload": payload if fields["WARC-Type"] == "response" else None,
    }


_FIELDS = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary()}


def _parsed(fields: list[str]):
    schema = pa.schema([(f, _FIELDS[f]) for f in fields])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            for i in range(0, len(batch), 256):
                rows = []
                for row in batch.slice(i, 256).to_pylist():
                    if row["path"] != path:
                        path, file = row["path"], _open(row["path"])
                    rows.append(parse_record(file.read_at(row["length"], row["start"])))
                yield pa.RecordBatch.from_pylist([{f: r[f] for f in fields} for r in rows], schema=schema)

    return parse


def read_archives(spark: SparkSession, folder: str, fields: tuple[str, ...] = tuple(_FIELDS)) -> DataFrame:
    """A row for each record of the archives in ``folder``, with the ``fields`` asked for.

    A revisit has no ``payload`` of its own; its size and digest are those of
    the full payload, which the record that it refers to holds.
    """
    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path")
    places = files.mapInArrow(_located, "path string, start long, length long")
    places = places.repartition("path", F.floor(F.col("start") / RANGE_BYTES)).sortWithinPartitions("path", "start")
    kinds = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    return places.mapInArrow(_parsed(list(fields)), ", ".join(f"{f} {kinds[_FIELDS[f]]}" for f in fields))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page and list the records as read back."""
    folder = new_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return read_archives(spark, folder, ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
