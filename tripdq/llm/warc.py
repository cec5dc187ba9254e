"""Write web pages as WARC archives, and read archives back even where they are damaged.

An archive is a file of gzip members with one record each. Of equal payloads only one is stored;
later captures revisit it. An empty member closes every archive.

The reader checks each record: its gzip checksum, its length, the blank lines after it and its
payload's digest. Where a check fails it goes on byte by byte to the next place that holds a valid
gzip member or an uncompressed record that starts with a version line. Everything from there on is
recovered, and the bytes between are reported as a gap.
"""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdq.llm.arrays import staged

#: Compressed bytes after which an archive is closed.
ARCHIVE_BYTES = 32 << 20
GZIP, VERSION, BLANK = b"\x1f\x8b\x08", b"WARC/1.", b"\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def record(key: int | None, first: int | None, url: str | None, payload: bytes, digest: str, date: str) -> bytes:
    """One capture: a response, or a revisit if ``first`` is the capture that holds the payload."""
    body = b"" if first is not None else payload
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Type": "response" if first is None else "revisit", "WARC-Record-ID": f"<urn:capture:{'' if key is None else key}>", "WARC-Date": date}
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe=string.punctuation)
    if first is not None:
        fields |= {"WARC-Refers-To": f"<urn:capture:{first}>", "WARC-Profile": SAME_PAYLOAD}
    fields |= {"WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response", "Content-Length": len(http) + len(body)}
    return "WARC/1.1\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + http + body + BLANK


def first_captures(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add ``first``, the smallest id among the rows with the same payload of ``least_bytes`` or more
    (columns ``id``, ``digest``, ``size``); NULL for rows that share theirs with no other.

    Payloads with more than a thousandth of all copies, so a thousand at most, are sent to every task;
    only others are joined by a shuffle, which gives every row without copies a key of its own.
    """
    copies = pages.filter(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    copies = staged(copies, "payload-copies")
    total = copies.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") * 1000 > total
    hot = copies.filter(frequent).select("digest", F.col("first").alias("__hot"))
    others = copies.filter(~frequent).select(F.col("digest").alias("__key"), F.col("first").alias("__other"))
    own = F.concat(F.lit("-"), F.monotonically_increasing_id())
    rows = pages.join(F.broadcast(hot), "digest", "left").withColumn("__key", F.when((F.col("size") >= least_bytes) & F.col("__hot").isNull(), F.col("digest")).otherwise(own))
    return rows.join(others, "__key", "left").select(*pages.columns, F.coalesce("__hot", "__other").alias("first"))


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", least_bytes: int = 100, date: str | None = None) -> None:
    """Write one record for each row of ``pages`` to archives in the new folder ``path``.

    Payloads are UTF-8; NULL counts as empty. Of equal ones of ``least_bytes`` or more, the row with
    the smallest id is the response and the others revisit it. Rows that share this id are
    all responses; rows without an id revisit, unless no copy has one. ``date`` is the capture time
    of all records, now by default. An empty table writes no archive.

    Spark's text writer names the archives ``part-*.txt``; each is a whole ``.warc.gz`` file.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"))
    rows = first_captures(rows.withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload")}), least_bytes)
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first"))

    def archives(batches):
        members, size = [], 0
        for batch in batches:
            for key, first, url, payload, digest in zip(*(c.to_pylist() for c in batch.columns)):
                members.append(gzip_member(record(key, first, url, payload, digest, date)))
                size += len(members[-1])
                if size >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], names=["archive"])
                    members, size = [], 0
        if members:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], names=["archive"])

    files = rows.select("id", refers_to.alias("first"), "url", "payload", "digest").mapInArrow(archives, "archive binary")
    # One archive is one line of a text file, and the empty member is the line's end.
    (files.select(F.col("archive").cast("string")).write.option("maxRecordsPerFile", 1)
     .option("encoding", "ISO-8859-1").option("lineSep", gzip_member(b"").decode("latin-1")).text(path))


class Damaged(Exception):
    """Why no valid record starts at a place."""


def member_at(data: memoryview, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``at``, and where it ends."""
    unpacker, parts, end = zlib.decompressobj(31), [], at
    try:
        while not unpacker.eof and end < len(data):
            parts.append(unpacker.decompress(data[end : end + 65536]))
            end = min(end + 65536, len(data))
    except zlib.error as problem:
        raise Damaged("broken gzip member") from problem
    if not unpacker.eof:
        raise Damaged("gzip member cut short")
    return b"".join(parts), end - len(unpacker.unused_data)


def record_at(data: bytes, at: int) -> tuple[dict, int]:
    """The uncompressed record at ``at`` as its output columns, and where it ends."""
    head_end = data.find(BLANK, at)
    if data[at : at + len(VERSION)] != VERSION or head_end < 0:
        raise Damaged("no record header")
    fields = dict(re.findall(r"^([^:\r\n]+):[ \t]*(.*?)[ \t]*\r?$", data[at : head_end + 2].decode(errors="replace"), re.M))
    fields = {name.lower(): value for name, value in fields.items()}
    start, length = head_end + len(BLANK), fields.get("content-length", "")
    end = start + int(length) if length.isascii() and length.isdigit() else -1
    if data[end : end + len(BLANK)] != BLANK or end < start:
        raise Damaged("wrong record length")
    kind, block = fields.get("warc-type"), data[start:end]
    http, blank, payload = block.partition(BLANK) if "application/http" in fields.get("content-type", "") else (b"", b"", block)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    size = len(payload)
    if kind == "revisit":
        stated = re.search(rb"(?im)^content-length:[ \t]*(\d+)", http)
        payload, size = None, int(stated[1]) if stated else None
    elif not digest or "sha256:" in fields["warc-payload-digest"]:
        found = hashlib.sha256(payload).hexdigest()
        if digest not in ("", found):
            raise Damaged("wrong payload digest")
        digest = found
    row = {"record_type": kind, "record_id": fields.get("warc-record-id"), "refers_to": fields.get("warc-refers-to"), "url": fields.get("warc-target-uri"),
           "payload_bytes": size, "payload_digest": digest or None, "payload": payload}
    return row, end + len(BLANK)


def salvage(data: bytes) -> Iterator[dict]:
    """All valid records of an archive in order, and the gaps between them, each with ``start`` and ``length``."""
    view, at, gap, problem = memoryview(data), 0, None, None
    while at < len(data):
        try:
            if data[at : at + len(GZIP)] == GZIP:
                content, end = member_at(view, at)
                rows = list(salvage(content))
                if rows and all(r.get("problem") for r in rows):
                    raise Damaged(rows[0]["problem"])
            else:
                row, end = record_at(data, at)
                rows = [row]
        except Damaged as found:
            if gap is None:
                gap, problem = at, str(found)
            at = min((x for x in (data.find(GZIP, at + 1), data.find(VERSION, at + 1)) if x > 0), default=len(data))
            continue
        if gap is not None:
            yield {"start": gap, "length": at - gap, "problem": problem}
            gap = None
        for row in rows:
            yield row | {"start": at, "length": end - at}
        at = end
    if gap is not None:
        yield {"start": gap, "length": len(data) - gap, "problem": problem}


RECORDS = ("archive string, start long, length long, problem string, record_type string, record_id string, refers_to string, url string, "
           "payload_bytes long, payload_digest string, payload binary")


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``path``, and every gap.

    ``start`` and ``length`` say which bytes of ``archive`` a row stands for. ``problem`` is NULL for
    valid records. For a gap it tells which check failed first, and the columns after it are NULL.
    Digests are bare hex SHA-256. A revisit has the size and digest of the payload it refers to, but not the
    payload. Without ``payloads`` that column is NULL in all rows. Records from inside one gzip member
    share its place.
    """
    schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[t]) for n, t in map(str.split, RECORDS.split(", "))])

    def read(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                archive, rows, size = batch.column("path")[row].as_py(), [], 0
                for found in salvage(batch.column("content")[row].as_py()):
                    if not payloads:
                        found.pop("payload", None)
                    rows.append(found | {"archive": archive})
                    size += len(found.get("payload") or b"") + 500
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, RECORDS)
