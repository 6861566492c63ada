"""Web pages in WARC archives: written with repeated payloads stored once, and read in parallel.

An archive is a file of gzip members, one for each record.  It has no index, so a task that starts in its
middle looks for the gzip magic, and takes a place for a record only if it decodes to a WARC header.  From there
on, each record begins where the one before it ends.  A task owns the records that start inside its range
of bytes, so every record is read once, wherever ranges are cut.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlanes.llm.skew import attach
from freightlanes.llm.storage import stored

#: An archive is closed at so many bytes; a task reads so many bytes of one.
ARCHIVE_BYTES, RANGE_BYTES = 1 << 30, 32 << 20
#: Ranges are dealt over so many tasks at most.
MAX_TASKS = 50_000
_CHUNK = 1 << 20
_BATCH_BYTES = 16 << 20
_PAGE = "urn:x-page:"
_MAGIC = b"\x1f\x8b\x08"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FILES = "path string, bytes long, records long"
_RECORDS = (
    "path string, position long, record_type string, record_id string, url string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def record_name(id_value) -> str:
    """The record id of a page."""
    return f"{_PAGE}{'' if id_value is None else id_value}"


def page_of(record_id: str, id_type: str = "long") -> Column:
    """The page id in a column of record ids; null for records of no page."""
    name = F.col(record_id)
    return F.when(name.startswith(_PAGE), F.substring(name, F.lit(len(_PAGE) + 1), F.length(name))).try_cast(id_type)


def digest(payload: bytes) -> str:
    """SHA-1 in base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(kind: str, name: str, written: str, block: bytes, **fields: str) -> bytes:
    """One record as a gzip member; underscores in field names stand for hyphens."""
    head = {"WARC-Type": kind, "WARC-Record-ID": f"<{name}>", "WARC-Date": written}
    head |= {k.replace("_", "-"): v for k, v in fields.items()} | {"Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    packer = zlib.compressobj(wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def page_record(page: dict, written: str) -> bytes:
    """The record of one page: its HTTP response, or only the head of that if another record has the payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n".encode()
    url = re.sub(r"[\s\x00-\x1f\x7f]", lambda c: "".join(f"%{b:02X}" for b in c[0].encode()), page["url"] or "")
    fields = {
        "WARC_Target_URI": url, "Content_Type": "application/http; msgtype=response",
        "WARC_Payload_Digest": "sha1:" + base64.b32encode(bytes.fromhex(page["sha1"])).decode(),
    }
    name = record_name(page["id"])
    if page["response"]:
        return record("response", name, written, head + (page["payload"] or b""), **fields)
    fields |= {"WARC_Refers_To": f"<{record_name(page['first'])}>", "WARC_Profile": _SAME_PAYLOAD}
    return record("revisit", name, written, head, **fields)


def write(
    pages: DataFrame, folder: str, id_col: str = "page_id", url: str = "url", html: str = "html",
    least_revisit_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write a record for each page into archives below ``folder``; returns ``(path, bytes, records)`` of each archive.

    Of equal payloads of at least ``least_revisit_bytes``, that of the largest id is stored as ``response``; the
    others are ``revisit`` records that refer to it.  Smaller payloads are all stored.

    The payload is the page in UTF-8, empty for null.  Repeated rows of the largest id are all responses, as are equal
    payloads whose ids are all null.  White space and control characters in a URL are percent-encoded; a null URL is empty.  Other columns are
    ignored.  A retried task writes new files, and only those of tasks that succeeded are in the result.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url).alias("url"), payload.alias("payload")).withColumns(
        {"sha1": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")}
    )
    copies = rows.where(F.col("payload_bytes") >= least_revisit_bytes).groupBy("sha1").agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("rows"))
    copies = stored(copies.where("rows > 1 and first is not null"), "repeated-payloads")
    response = F.col("first").isNull() | F.col("id").eqNullSafe(F.col("first"))
    placed = attach(rows, copies, "sha1", "rows", "left").withColumn("response", response)
    placed = placed.withColumn("payload", F.when(F.col("response"), F.col("payload")))
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _located(folder)
        system.create_dir(root, recursive=True)
        name, out, files = None, None, []

        def close() -> None:
            files.append((f"{folder}/{name}", out.tell(), count))
            out.close()

        for batch in batches:
            for i in range(batch.num_rows):
                if out is None:
                    name, count = f"{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}.warc.gz", 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                    out.write(record("warcinfo", f"urn:uuid:{uuid.uuid4()}", written, b"format: WARC File Format 1.1\r\n", WARC_Filename=name))
                out.write(page_record(batch.slice(i, 1).to_pylist()[0], written))
                count += 1
                if out.tell() >= archive_bytes:
                    close()
                    out = None
        if out is not None:
            close()
        path, size, records = zip(*files, strict=True) if files else ((), (), ())
        yield pa.RecordBatch.from_pydict({"path": pa.array(path, pa.string()), "bytes": pa.array(size, pa.int64()), "records": pa.array(records, pa.int64())})

    return stored(placed.mapInArrow(archive, _FILES), "archives")


class Archive:
    """Finds and decodes the records of one open file."""

    def __init__(self, file: pa.NativeFile):
        self.file = file

    def is_record(self, at: int) -> bool:
        """Whether the bytes at a place decode to the start of a WARC header."""
        self.file.seek(at)
        try:
            return zlib.decompressobj(wbits=31).decompress(self.file.read(4096), 5) == b"WARC/"
        except zlib.error:
            return False

    def decoded(self, at: int) -> tuple[bytes, int | None]:
        """The gzip member at a place, and the place after it (None if it is damaged or cut off)."""
        unpacker, parts = zlib.decompressobj(wbits=31), []
        self.file.seek(at)
        while not unpacker.eof:
            chunk = self.file.read(_CHUNK)
            try:
                parts.append(unpacker.decompress(chunk))
            except zlib.error:
                return b"", None
            if not chunk:
                return b"", None
        return b"".join(parts), self.file.tell() - len(unpacker.unused_data)

    def next_record(self, start: int, end: int) -> int | None:
        """The first place in ``[start, end)`` where a record begins."""
        while start < end:
            self.file.seek(start)
            chunk = self.file.read(min(_CHUNK, end - start) + len(_MAGIC) - 1)
            at = chunk.find(_MAGIC)
            while at >= 0:
                if self.is_record(start + at):
                    return start + at
                at = chunk.find(_MAGIC, at + 1)
            start += _CHUNK
        return None

    def records(self, start: int, end: int) -> Iterator[tuple[int, bytes, bool]]:
        """``(place, content, whole)`` of each record that begins in ``[start, end)``."""
        at = self.next_record(start, end)
        while at is not None:
            content, after = self.decoded(at)
            yield at, content, after is not None
            at = self.next_record(after or at + 1, end)


def parsed(content: bytes) -> dict:
    """The columns that a record's content gives."""
    head, _, block = content.partition(b"\r\n\r\n")
    lines = [line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:]]
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    block = block[: int(fields.get("content-length", len(block)))]
    out = {
        "record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id", "").strip("<>"),
        "url": fields.get("warc-target-uri"), "payload": block, "refers_to": None,
    }
    http = b""
    if fields.get("content-type", "").startswith("application/http"):
        http, _, out["payload"] = block.partition(b"\r\n\r\n")
    out |= {"payload_bytes": len(out["payload"]), "payload_digest": digest(out["payload"])}
    if out["record_type"] == "revisit":
        length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        out |= {
            "payload": None, "payload_bytes": int(length[1]) if length else None,
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        }
    return out


def read(spark: SparkSession, files: DataFrame, range_bytes: int = RANGE_BYTES, keep_payload: bool = True) -> DataFrame:
    """Every record of the archives ``files(path, bytes)``, read in ranges of ``range_bytes``.

    Columns: ``path`` and ``position`` of the record, ``record_type``, ``record_id``, ``url``, ``refers_to`` (the
    record id that a revisit points to), ``payload_bytes`` and ``payload_digest`` (SHA-1, base 32) of the full payload, and
    ``payload`` (null for revisits and unless ``keep_payload``).  The digest of a stored payload is computed, that of a
    revisit is the one it states.

    A record that is cut off or fails its checksum has the type ``damaged`` and no other values; reading goes on with the next
    one.  Transfer encodings of HTTP are not undone.  Every member must be one record, as the format asks.
    """
    size = F.col("bytes")
    ranges = files.where(size > 0).select("path", F.explode(F.sequence(F.lit(0), size - 1, F.lit(range_bytes))).alias("start"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                system, path = _located(part["path"])
                rows, held = [], 0
                with system.open_input_file(path) as file:
                    for at, content, whole in Archive(file).records(part["start"], part["start"] + range_bytes):
                        found = parsed(content) if whole else {"record_type": "damaged"}
                        held += 200 + (len(found.get("payload") or b"") if keep_payload else 0)
                        rows.append({**found, "path": part["path"], "position": at, **({} if keep_payload else {"payload": None})})
                        if held >= _BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)

    # The ranges are short rows, which Spark would otherwise leave to one task.
    return ranges.repartition(min(MAX_TASKS, max(1, ranges.count()))).mapInArrow(scan, _RECORDS)


_ARROW = pa.schema([
    (field.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[field.split()[1]]) for field in _RECORDS.split(", ")
])
