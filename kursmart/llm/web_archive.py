"""Web archives in ZIP packages: writing them from crawled pages and reading records by range.

A package is a ZIP file with stored (not deflated) members: ``archive/data.warc.gz`` holds WARC
records, each a gzip member of its own, and ``indexes/index.cdx`` one line per record with its
place. A reader finds both members through the central directory (ZIP64 included) and then reads
single records by their byte ranges; nothing is extracted.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "<urn:page:"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


# --- packages -------------------------------------------------------------------------------


class ZipPackage:
    """The stored members of a ZIP file that is read by ranges: ``read(offset, length)`` gives bytes."""

    def __init__(self, read: Callable[[int, int], bytes], size: int):
        self.read = read
        self.members: dict[str, tuple[int, int, int]] = {}  # name -> local header, stored size, method
        at, length, count = self._directory(size)
        directory = read(at, length)
        at = 0
        for _ in range(count):
            (signature, _, _, _, method, _, _, _, packed, plain, name_len, extra_len, note_len, _, _, _, header) = struct.unpack_from(
                "<IHHHHHHIIIHHHHHII", directory, at
            )
            if signature != 0x02014B50:
                raise ValueError("damaged central directory")
            name = directory[at + 46 : at + 46 + name_len].decode("utf-8")
            extra = directory[at + 46 + name_len : at + 46 + name_len + extra_len]
            wide = self._zip64_field(extra)
            if plain == 0xFFFFFFFF:
                plain = next(wide)
            if packed == 0xFFFFFFFF:
                packed = next(wide)
            if header == 0xFFFFFFFF:
                header = next(wide)
            self.members[name] = (header, packed, method)
            at += 46 + name_len + extra_len + note_len

    def _directory(self, size: int) -> tuple[int, int, int]:
        """Offset, length and number of entries of the central directory."""
        tail_at = max(0, size - 22 - 0xFFFF)
        tail = self.read(tail_at, size - tail_at)
        end = tail.rfind(b"PK\x05\x06")
        if end < 0:
            raise ValueError("not a ZIP file")
        count, length, offset = struct.unpack_from("<HII", tail, end + 10)
        locator = tail_at + end - 20
        if locator >= 0:
            signature, _, record = struct.unpack_from("<IIQ", self.read(locator, 20))
            if signature == 0x07064B50:
                count, length, offset = struct.unpack_from("<QQQ", self.read(record, 56), 32)
        return offset, length, count

    @staticmethod
    def _zip64_field(extra: bytes) -> Iterator[int]:
        at = 0
        while at + 4 <= len(extra):
            kind, length = struct.unpack_from("<HH", extra, at)
            if kind == 1:
                yield from struct.unpack_from(f"<{length // 8}Q", extra, at + 4)
                return
            at += 4 + length

    def place(self, name: str) -> tuple[int, int]:
        """Where a stored member's bytes begin in the file, and how many they are."""
        header, size, method = self.members[name]
        if method != 0:
            raise ValueError(f"{name} is compressed; only stored members can be read by range")
        name_len, extra_len = struct.unpack_from("<HH", self.read(header, 30), 26)
        return header + 30 + name_len + extra_len, size


def package(records: list[bytes], lines: list[dict]) -> bytes:
    """A package of the given gzip members; ``lines`` gets each record's offset and length.

    The file ends with a comment of one line feed.
    """
    at = 0
    for record, line in zip(records, lines):
        line |= {"offset": at, "length": len(record)}
        at += len(record)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as z:
        for name, content in ((DATA, b"".join(records)), (INDEX, "".join(json.dumps(x) + "\n" for x in lines).encode())):
            z.writestr(zipfile.ZipInfo(name, (1980, 1, 1, 0, 0, 0)), content)
        z.comment = b"\n"
    return out.getvalue()


def read_records(archive: ZipPackage) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content of every record that the package's index lists."""
    data, _ = archive.place(DATA)
    for line in archive.read(*archive.place(INDEX)).splitlines():
        place = json.loads(line)
        record = zlib.decompress(archive.read(data + place["offset"], place["length"]), 31)
        head, _, content = record.partition(b"\r\n\r\n")
        fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
        yield fields, content[: int(fields["Content-Length"])]


# --- records --------------------------------------------------------------------------------


def warc_record(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """A response with its payload, or, if ``original`` names an equal page, a revisit without it."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    content = http if original is not None else http + payload
    name = "" if page_id is None else page_id
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"{ID_PREFIX}{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "").splitlines()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(content)),
    }
    if original is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"{ID_PREFIX}{original}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + content + b"\r\n\r\n") + packer.flush()


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    revisit_bytes: int = 0,
    package_bytes: int = 8 << 20,
    date: str = "2020-01-01T00:00:00Z",
) -> None:
    """Writes one record per row into ZIP packages of about ``package_bytes`` under ``folder``.

    Of rows with equal payloads of at least ``revisit_bytes`` bytes, the one with the largest id is
    a response and the others revisit it. A null page has an empty payload; rows that repeat the
    largest id are responses too; a row without an id can revisit, but is never revisited.
    Spark writes the files with its own commit protocol, to any store that it can write to.
    """
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("sha", F.sha1("payload"))
    repeated = (
        rows.filter(F.length("payload") >= revisit_bytes).groupBy("sha").agg(F.max("id").alias("latest"), F.count("*").alias("n")).filter("n > 1")
    )
    original = F.when(~F.col("latest").eqNullSafe(F.col("id")), F.col("latest"))
    rows = rows.join(repeated, "sha", "left").select("id", "url", "payload", original.alias("original"))

    def packages(batches):
        records, lines, size = [], [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                records.append(warc_record(*row, date))
                lines.append({"url": row[1], "page": row[0]})
                size += len(records[-1])
                if size >= package_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([package(records, lines)[:-1]], pa.binary())], ["content"])
                    records, lines, size = [], [], 0
        if records:
            yield pa.RecordBatch.from_arrays([pa.array([package(records, lines)[:-1]], pa.binary())], ["content"])

    # the text writer ends each file with the line feed that is the package's comment
    content = rows.mapInArrow(packages, "content binary").select(F.col("content").cast("string"))
    content.write.option("maxRecordsPerFile", 1).option("compression", "none").text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, url, record_type, refers_to, payload_bytes, payload_digest) of every record under ``folder``.

    Size and digest are those of the full payload; a revisit takes them from the response that it
    refers to.
    """

    def rows(batches):
        for batch in batches:
            for content in batch.column(0):
                view = memoryview(content.as_buffer())
                out = []
                for fields, block in read_records(ZipPackage(lambda at, n: bytes(view[at : at + n]), len(view))):
                    payload = block.partition(b"\r\n\r\n")[2]
                    own, other = (fields.get(k, "").removeprefix(ID_PREFIX).rstrip(">") for k in ("WARC-Record-ID", "WARC-Refers-To"))
                    response = fields["WARC-Type"] == "response"
                    out.append({
                        "page_id": int(own) if own else None,
                        "url": fields.get("WARC-Target-URI"),
                        "record_type": fields["WARC-Type"],
                        "refers_to": int(other) if other else None,
                        "payload_bytes": len(payload) if response else None,
                        "payload_digest": payload_digest(payload) if response else None,
                    })
                yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ])
    files = spark.read.format("binaryFile").load(folder).select("content")
    records = files.mapInArrow(
        rows, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
    ).checkpoint()
    visited = records.filter("refers_to is not null").select(F.col("refers_to").alias("target")).distinct()
    originals = (
        records.filter("record_type = 'response'")
        .join(visited, F.col("page_id") == F.col("target"), "left_semi")
        .select(F.col("page_id").alias("target"), F.col("payload_bytes").alias("full_bytes"), F.col("payload_digest").alias("full_digest"))
        .distinct()
    )
    return records.join(originals, F.col("refers_to") == F.col("target"), "left").select(
        "page_id",
        "url",
        "record_type",
        "refers_to",
        F.coalesce("payload_bytes", "full_bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "full_digest").alias("payload_digest"),
    )
