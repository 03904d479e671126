"""Conversion of legacy ARC web archives to WARC.

An ARC file starts with a version block that names the fields of its record
headers: five in version 1, ten in version 2. Each record is a header line and
as many bytes as it declares. The converter gives every record the WARC headers
that ARC lacks (an identifier, a type, digests) and keeps what it has. Payloads
that were captured before are written as revisits, without the payload.

Archives are read and written by Spark's own sources, whole files at a time, so
any store that Spark reaches will do.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.llm.frames import stored

#: fields of a record header line by ARC version
FIELDS = {
    1: ["url", "ip", "date", "type", "length"],
    2: ["url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"],
}
#: shorter payloads are always written in full
MIN_REVISIT_BYTES = 100
NO_DATE = "-"
_ROWS = 500
_BYTES = 8 << 20


@dataclass
class ArcRecord:
    fields: dict[str, str]
    content: bytes

    @property
    def is_http(self) -> bool:
        return self.content.startswith(b"HTTP/")

    @property
    def head(self) -> bytes:
        """The HTTP header with its empty line; nothing for other records."""
        end = self.content.find(b"\r\n\r\n") if self.is_http else -1
        return self.content[: end + 4] if end >= 0 else b""

    @property
    def payload(self) -> bytes:
        return self.content[len(self.head) :]

    @property
    def date(self) -> str | None:
        """Capture time in WARC form, or None if the header has no valid one."""
        try:
            return datetime.strptime(self.fields["date"], "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ").rjust(20, "0")
        except ValueError:
            return None


def unpacked(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def read_arc(content: bytes) -> Iterator[ArcRecord]:
    """Records of an ARC file after its version block, by their declared lengths.

    Spaces inside a URL stay in it: the other fields are taken from the right.
    """
    version, at = 1, 0
    while at < len(content):
        end = content.find(b"\n", at)
        line = content[at : end if end >= 0 else len(content)]
        if not line.strip():
            at += len(line) + 1
            continue
        names = FIELDS[1] if line.startswith(b"filedesc:") and at == 0 and line.count(b" ") < 9 else FIELDS[version]
        values = line.decode("utf-8", "surrogateescape").rstrip("\r").rsplit(" ", len(names) - 1)
        if len(values) != len(names) or not values[-1].isdigit():
            raise ValueError(f"not an ARC record header at byte {at}: {line[:80]!r}")
        fields = dict(zip(names, values, strict=True))
        start = at + len(line) + 1
        body = content[start : start + int(fields["length"])]
        if len(body) < int(fields["length"]):
            raise ValueError(f"the ARC record at byte {at} is cut off")
        if fields["url"].startswith("filedesc:"):
            version = int(body.split(None, 1)[0])
        else:
            yield ArcRecord(fields, body)
        at = start + len(body)


def record_id(url: str, date: str | None, payload_digest: str) -> str:
    """An identifier that depends on the record alone, so that a repeated conversion gives the same one."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {payload_digest}')}>"


def warc_record(record: ArcRecord, digest: str, original: tuple[str, str | None] | None) -> bytes:
    """The record as WARC; with ``original`` (URL and date of the first capture) as a revisit of it."""
    url = record.fields["url"]
    kind = "revisit" if original else "response" if record.is_http else "resource"
    block = record.head if original else record.content
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id(url, record.date, digest),
        "WARC-Target-URI": url,
        "WARC-Date": record.date or "1970-01-01T00:00:00Z",
        "WARC-IP-Address": record.fields["ip"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "X-Payload-Length": str(len(record.payload)),
    }
    if original:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": record_id(*original, digest),
            "WARC-Refers-To-Target-URI": original[0],
            "WARC-Refers-To-Date": original[1] or "1970-01-01T00:00:00Z",
        }
    headers["Content-Type"] = "application/http; msgtype=response" if record.is_http else record.fields["type"]
    headers["Content-Length"] = str(len(block))
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode("utf-8", "surrogateescape")
    return b"WARC/1.1\r\n" + head + b"\r\n" + block + b"\r\n\r\n"


@dataclass
class WarcRecord:
    headers: dict[str, str] = field(default_factory=dict)
    block: bytes = b""


def read_warc(content: bytes) -> Iterator[WarcRecord]:
    """Records of a WARC file by their declared lengths."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8", "surrogateescape").split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        size = int(headers["Content-Length"])
        yield WarcRecord(headers, content[end + 4 : end + 4 + size])
        at = end + 4 + size + 4


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as batches of bounded size."""
    kept, size = [], 0
    for row in rows:
        kept.append(row)
        size += sum(len(x) for x in row if isinstance(x, bytes | str))
        if len(kept) >= _ROWS or size >= _BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*kept, strict=True), schema.types, strict=True)], schema=schema)
            kept, size = [], 0
    if kept:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*kept, strict=True), schema.types, strict=True)], schema=schema)


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.column(0)[i].as_py(), unpacked(batch.column(1)[i].as_py())


def write_records(records: DataFrame, column: str, path: str) -> None:
    """Write binary records that end with a line feed, one after the other, as gzip files, one for each partition."""
    whole = F.expr(f"substring({column}, 1, length({column}) - 1)").cast("string")
    records.select(whole.alias("value")).write.option("lineSep", "\n").option("compression", "gzip").text(path)


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str) -> None:
    """Convert all ARC files of a folder to WARC files in a new folder.

    Of equal payloads of at least MIN_REVISIT_BYTES, the earliest capture keeps
    the payload (records without a date come last, then the URL decides, then
    the place in the archives). An unreadable ARC file fails the conversion.
    """
    found_schema = pa.schema([("file", pa.string()), ("place", pa.int64()), ("url", pa.string()), ("date", pa.string()), ("digest", pa.string()), ("size", pa.int64())])

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (path, i, r.fields["url"], r.date, hashlib.sha256(r.payload).hexdigest(), len(r.payload))
            for path, content in _contents(batches)
            for i, r in enumerate(read_arc(content))
        )
        yield from _batches(rows, found_schema)

    files = _files(spark, arc_path)
    found = files.mapInArrow(survey, "file string, place bigint, url string, date string, digest string, size bigint")
    found = stored(found, "archive-records").where(F.col("size") >= MIN_REVISIT_BYTES)
    first = F.struct(F.col("date").isNull().alias("undated"), "date", "url", "file", "place")
    originals = found.groupBy("digest").agg(F.min(first).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    mine = (F.col("file") == F.col("first.file")) & (F.col("place") == F.col("first.place"))
    # what a file needs to know: which of its records repeat which capture
    revisits = found.join(originals, "digest").where(~mine).groupBy("file").agg(
        F.collect_list(F.struct("place", F.col("first.url").alias("url"), F.col("first.date").alias("date"))).alias("revisits")
    )

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[bytes]]:
            for batch in batches:
                for i in range(batch.num_rows):
                    known = {r["place"]: (r["url"], r["date"]) for r in batch.column(1)[i].as_py() or ()}
                    for place, r in enumerate(read_arc(unpacked(batch.column(0)[i].as_py()))):
                        yield (warc_record(r, hashlib.sha256(r.payload).hexdigest(), known.get(place)),)

        yield from _batches(rows(), pa.schema([("record", pa.binary())]))

    told = files.join(revisits.withColumnRenamed("file", "path"), "path", "left").select("content", "revisits")
    write_records(told.mapInArrow(convert, "record binary"), "record", warc_path)


def archive_index(spark: SparkSession, warc_path: str) -> DataFrame:
    """One row per WARC record: its headers, and length and digest of the payload it stands for.

    The digest of a stored payload is computed from its bytes, that of a revisit is read from its header.
    """
    schema = pa.schema([(n, pa.string()) for n in ("record_type", "url", "date", "refers_to_url", "refers_to_date", "payload_digest")] + [("payload_bytes", pa.int64())])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for _, content in _contents(batches):
                for r in read_warc(content):
                    h = r.headers
                    digest, size = h["WARC-Payload-Digest"].removeprefix("sha256:"), int(h["X-Payload-Length"])
                    if h["WARC-Type"] != "revisit":
                        payload = r.block.split(b"\r\n\r\n", 1)[1] if r.block.startswith(b"HTTP/") else r.block
                        digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
                    yield (h["WARC-Type"], h["WARC-Target-URI"], h["WARC-Date"], h.get("WARC-Refers-To-Target-URI"), h.get("WARC-Refers-To-Date"), digest, size)

        yield from _batches(rows(), schema)

    return _files(spark, warc_path).mapInArrow(index, ", ".join(f"{n} {'bigint' if n == 'payload_bytes' else 'string'}" for n in schema.names))
