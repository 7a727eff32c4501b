"""Web archives in ZIP packages: written from a page table and read by ranges.

A package holds stored (uncompressed) members: ``archive/data.warc`` with the
records and ``indexes/index.cdx`` with a line "offset length record-id" for
each. The reader parses the end record, its ZIP64 form and the central
directory, and then reads single records by offset; nothing is extracted.

Packages are rows (name, content), so that Spark's own writers and readers
place them on any storage; ``spark.read.format("binaryFile")`` gives rows
with the same ``content`` column for packages that came as files.
"""

from __future__ import annotations

import hashlib
import io
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORDS, INDEX = "archive/data.warc", "indexes/index.cdx"
#: Bytes of records in a package.
PACKAGE_BYTES = 16_000_000
#: Shorter payloads are stored in full even if an equal one exists.
LEAST_REVISIT_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID = "urn:page:"


def mark_revisits(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
                  least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Pages with payload, its SHA-1, and ``refers_to``: the largest id among equal payloads, if that is another page.

    A null html is an empty payload. Only digests that occur more than once
    are joined back, and they are counted by partial sums, so one payload on
    many pages is no hot spot.
    """
    rows = pages.select(F.col(page_id).cast("bigint").alias("page_id"), F.col(url).cast("string").alias("url"),
                        F.encode(F.coalesce(F.col(html).cast("string"), F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    shared = (rows.where(F.length("payload") >= least_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return rows.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")).alias("refers_to"))


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record with its HTTP head; a revisit has the head only, which still states the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    name = "none" if page_id is None else page_id
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{PAGE_ID}{name}>",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if url is not None:
        head.append(f"WARC-Target-URI: {' '.join(url.split())}")
    if revisit:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <{PAGE_ID}{refers_to}>"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def package(records: list[tuple[str, bytes]]) -> bytes:
    """A ZIP package of records given with their ids."""
    lines, at = [], 0
    for record_id, record in records:
        lines.append(f"{at} {len(record)} {record_id}\n")
        at += len(record)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as members:
        with members.open(RECORDS, "w", force_zip64=True) as member:
            for _, record in records:
                member.write(record)
        members.writestr(INDEX, "".join(lines))
    return out.getvalue()


def write_packages(pages: DataFrame, path: str, page_bytes: int = PACKAGE_BYTES) -> None:
    """Write the pages of ``mark_revisits`` as packages to the new folder ``path``."""

    def packages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(records: list[tuple[str, bytes]]) -> pa.RecordBatch:
            content = package(records)
            name = f"{uuid.UUID(hashlib.md5(content).hexdigest())}.wacz"
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([content], pa.binary())], ["name", "content"])

        records, size = [], 0
        for batch in batches:
            for page in batch.to_pylist():
                record = warc_record(**page)
                records.append((str(page["page_id"]), record))
                size += len(record)
                if size >= page_bytes:
                    yield row(records)
                    records, size = [], 0
        if records:
            yield row(records)

    pages.select("page_id", "url", "payload", "digest", "refers_to") \
        .mapInArrow(packages, "name string, content binary").write.parquet(path)


class ZipMembers:
    """Places of the stored members of a ZIP file, from its directories."""

    def __init__(self, data: memoryview):
        self.data = data
        end = bytes(data[-65_557:]).rfind(b"PK\5\6")
        if end < 0:
            raise ValueError("no ZIP end record")
        end += max(0, len(data) - 65_557)
        count, _, start = struct.unpack("<HII", data[end + 10:end + 20])
        locator = end - 20
        if locator >= 0 and data[locator:locator + 4] == b"PK\6\7":
            wide, = struct.unpack("<Q", data[locator + 8:locator + 16])
            count, _, start = struct.unpack("<QQQ", data[wide + 32:wide + 56])
        self.places: dict[str, tuple[int, int]] = {}
        for _ in range(count):
            start = self._entry(start)

    def _entry(self, at: int) -> int:
        """Note one member of the central directory and return where the next entry begins."""
        data = self.data
        if data[at:at + 4] != b"PK\1\2":
            raise ValueError("damaged ZIP directory")
        method, = struct.unpack("<H", data[at + 10:at + 12])
        packed, size, name_len, extra_len, note_len = struct.unpack("<IIHHH", data[at + 20:at + 34])
        header, = struct.unpack("<I", data[at + 42:at + 46])
        name = bytes(data[at + 46:at + 46 + name_len]).decode()
        extra, stop = at + 46 + name_len, at + 46 + name_len + extra_len
        while extra + 4 <= stop:
            kind, length = struct.unpack("<HH", data[extra:extra + 4])
            if kind == 1:  # ZIP64: 64-bit values for those fields that are full, in this order
                wide = iter(struct.unpack(f"<{length // 8}Q", data[extra + 4:extra + 4 + length // 8 * 8]))
                size = next(wide) if size == 0xFFFFFFFF else size
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra += 4 + length
        if method == 0:
            local_name, local_extra = struct.unpack("<HH", data[header + 26:header + 30])
            self.places[name] = (header + 30 + local_name + local_extra, size)
        return stop + note_len

    def read(self, name: str, offset: int = 0, length: int | None = None) -> memoryview:
        """A range of a stored member."""
        start, size = self.places[name]
        length = size - offset if length is None else length
        if offset < 0 or offset + length > size:
            raise ValueError(f"range outside of {name}")
        return self.data[start + offset:start + offset + length]


def parse_record(record: memoryview) -> dict:
    """A record's fields: page_id, url, record_type, payload_digest, refers_to, payload_bytes and payload."""
    head, _, block = bytes(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(line[16:]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length: "))
    revisit, digest = fields["WARC-Type"] == "revisit", fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and (len(payload) != length or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda name: None if name is None or name.endswith("none>") else int(name.strip("<>").removeprefix(PAGE_ID))
    return {"page_id": number(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"], "payload_digest": digest, "refers_to": number(fields.get("WARC-Refers-To")),
            "payload_bytes": length, "payload": None if revisit else payload}


RECORD_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                           ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                           ("payload", pa.binary())])


def read_packages(packages: DataFrame) -> DataFrame:
    """Every record of packages given by their ``content``, one row each."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                members = ZipMembers(memoryview(content.as_buffer()))
                places = [line.split(b" ", 2) for line in bytes(members.read(INDEX)).splitlines()]
                for low in range(0, len(places), 500):
                    rows = [parse_record(members.read(RECORDS, int(a), int(n))) for a, n, _ in places[low:low + 500]]
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    return packages.select("content").mapInArrow(
        records, "page_id bigint, url string, record_type string, payload_digest string, refers_to bigint, "
                 "payload_bytes bigint, payload binary")
