"""Web archives: writing WARC records with Spark, and a reader that salvages damaged archives."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reclab.llm.common import marked, new_shared_folder
from reclab.sources.tables import read_table

CRLF = "\r\n"
MEMBER = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
START = re.compile(re.escape(MEMBER) + b"|" + re.escape(VERSION))
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_FIELDS = pa.schema([
    ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
    ("problem", pa.string()), ("record_type", pa.string()), ("record_id", pa.string()),
    ("target_uri", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()), ("payload", pa.binary())])
RECORD_SCHEMA = ("archive string, offset long, length long, problem string, record_type string, "
                 "record_id string, target_uri string, refers_to string, payload_digest string, "
                 "payload_bytes long, payload binary")


@dataclass
class Record:
    """One record of an archive, or a quarantined range of bytes if ``problem`` is set."""

    offset: int
    length: int
    problem: str | None = None
    headers: dict[str, str] | None = None
    block: bytes = b""


# ---------------------------------------------------------------------------------- writing

def write_pages(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                html_col: str = "html", revisit_bytes: int = 1000,
                records_per_file: int = 5000, archive_bytes: int = 512 << 20) -> None:
    """Write each row as one WARC record to new archives in the folder ``path``.

    Of rows with equal payloads of at least ``revisit_bytes``, that with the largest id becomes
    a response and the others revisit records that refer to it and carry no payload; all other
    rows become responses. If the largest id itself is repeated, each of its rows is a response.
    Null payloads count as empty, a null id is written as an empty one, and a missing URL is left
    out. Spark writes the files, so any file system it knows will do.

    An archive holds ``records_per_file`` records at most, and about ``archive_bytes`` of payloads
    unless one alone is larger. Longer pages therefore go to archives of their own with fewer
    records each. An empty table gives a folder without records.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        payload.alias("html"), F.octet_length(payload).alias("n"),
                        F.sha1(payload.cast("binary")).alias("digest"))
    shared = (rows.where(F.col("n") >= revisit_bytes).groupBy("digest")
              .agg(F.max("id").alias("first"), F.count("*").alias("rows")).where("rows > 1"))
    # Payloads that are alone stay where they are.
    met, others = marked(rows, [F.col("digest")], shared.drop("rows"))
    rows = met.unionByName(others, allowMissingColumns=True)
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))

    def record_id(name: str):
        return F.concat(F.lit("<urn:x-page:"), F.coalesce(F.col(name).cast("string"), F.lit("")),
                        F.lit(">"))

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"
                          "Content-Length: "), F.col("n"), F.lit(CRLF * 2))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    uri = F.regexp_replace("url", r"[\s\p{Cntrl}]", "%20")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), record_id("id")),
        F.concat(F.lit("WARC-Date: "),
                 F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {REVISIT_PROFILE}{CRLF}WARC-Refers-To: "),
                                 record_id("first"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    ]
    # The writer ends each value with one line break, which completes the record.
    value = F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF * 2), block, F.lit(CRLF))
    longest = pages.agg(F.max(F.octet_length(html_col))).first()[0] or 0
    above, up_to, mode = -1, archive_bytes // records_per_file, "error"
    while above < longest:
        (rows.where(F.col("n").between(above + 1, up_to)).select(value.alias("value"))
         .write.mode(mode).option("lineSep", CRLF)
         .option("maxRecordsPerFile", max(1, archive_bytes // max(1, up_to))).text(path))
        above, up_to, mode = up_to, max(1, up_to) * 8, "append"


# ---------------------------------------------------------------------------------- reading

def parse_record(data: bytes, start: int) -> Record:
    """The record that begins at ``start``; raises ValueError if any check fails."""
    head_end = data.find(b"\r\n\r\n", start)
    if head_end < 0:
        raise ValueError("header does not end")
    lines = data[start:head_end].decode("utf-8", "replace").split(CRLF)[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("no valid content length")
    begin = head_end + 4
    end = begin + int(headers["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    record = Record(start, end + 4 - start, headers=headers, block=data[begin:end])
    name, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if (name == "sha1" and headers.get("warc-type") == "response" and len(digest) == 40
            and hashlib.sha1(payload_of(record)).hexdigest() != digest.lower()):
        raise ValueError("payload does not match its digest")
    return record


def payload_of(record: Record) -> bytes:
    """The block without its HTTP header, if it has one."""
    if record.headers.get("content-type", "").startswith("application/http"):
        return record.block.partition(b"\r\n\r\n")[2]
    return record.block


def before_damage(inflater, step: bytes) -> Iterator[bytes]:
    """What ``step`` gives before its damage, byte by byte, as zlib returns nothing from a call
    that fails."""
    with suppress(zlib.error):
        for i in range(len(step)):
            yield inflater.decompress(step[i:i + 1])


def unzip_member(data: bytes, start: int) -> tuple[bytes, int, str | None]:
    """Content of the gzip member at ``start``, the offset behind it, and what broke it off."""
    inflater, parts, at = zlib.decompressobj(31), [], start
    while at < len(data) and not inflater.eof:
        step, before = data[at:at + 65536], inflater.copy()
        try:
            parts.append(inflater.decompress(step))
        except zlib.error as e:
            parts += before_damage(before, step)
            return b"".join(parts), start + len(MEMBER), str(e)
        at += 65536
    if not inflater.eof:
        return b"".join(parts), start + len(MEMBER), "member is cut off"
    return b"".join(parts), min(at, len(data)) - len(inflater.unused_data), None


def salvage_records(data: bytes) -> Iterator[Record]:
    """All records that can be read from an archive, plain or gzipped, in order.

    Where a check fails, reading goes on at the next version line or gzip member that holds a
    valid record. The bytes passed over are reported as one record with ``problem`` set. What a
    broken member still gives is read too; its records have the member's offset. An empty
    archive has no records.
    """
    at, gap, problem = 0, None, None
    while at < len(data):
        found, after = [], at + 1
        if data.startswith(MEMBER, at):
            text, after, broken = unzip_member(data, at)
            inner = list(salvage_records(text))
            good = [r for r in inner if not r.problem]
            found = [Record(at, after - at, r.problem, r.headers, r.block)
                     for r in (good if broken else inner)]
            problem = problem if gap is not None or not broken else broken
            if broken and good:
                if gap is not None:
                    yield Record(gap, at - gap, problem)
                yield from found
                found, gap, problem = [], at, broken
            clean = not broken
        elif data.startswith(VERSION, at):
            try:
                found = [parse_record(data, at)]
                after = at + found[0].length
                clean = True
            except ValueError as e:
                clean, problem = False, problem if gap is not None else str(e)
        else:
            clean, problem = False, problem if gap is not None else "no record starts here"
        if clean:
            if gap is not None:
                yield Record(gap, at - gap, problem)
                gap = problem = None
            yield from found
            at = after
        else:
            gap = at if gap is None else gap
            following = START.search(data, max(after, at + 1))
            at = following.start() if following else len(data)
    if gap is not None:
        yield Record(gap, len(data) - gap, problem)


def _row(archive: str, r: Record) -> dict:
    row = {"archive": archive, "offset": r.offset, "length": r.length, "problem": r.problem}
    if r.headers is None:
        return row
    kind, payload = r.headers.get("warc-type"), payload_of(r)
    digest, size = hashlib.sha1(payload).hexdigest(), len(payload)
    if kind == "revisit":
        # The payload itself is elsewhere; the digest and the HTTP header still describe it.
        digest = r.headers.get("warc-payload-digest", "").partition(":")[2].lower() or None
        length = re.search(rb"(?im)^content-length:\s*(\d+)", r.block)
        size, payload = int(length[1]) if length else None, None
    return row | {"record_type": kind, "record_id": r.headers.get("warc-record-id"),
                  "target_uri": r.headers.get("warc-target-uri"),
                  "refers_to": r.headers.get("warc-refers-to"), "payload_digest": digest,
                  "payload_bytes": size, "payload": payload}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the archives in ``path``, and a row for each damaged range of bytes.

    Damaged ranges have ``problem`` set and only archive, offset and length besides. Each archive
    is read by one task, so it must fit into that task's memory; ``payloads=False`` leaves the
    payload column null.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, size = [], 0
                for record in salvage_records(content.as_py()):
                    row = _row(archive, record)
                    size += len(row.get("payload") or b"")
                    rows.append(row if payloads else row | {"payload": None})
                    if len(rows) >= 1000 or size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=RECORD_FIELDS)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=RECORD_FIELDS)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(records, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives, read them back, and list each page's record."""
    folder = new_shared_folder(spark, "warc")
    write_pages(read_table(spark, data_dir, "pages", "page_id", "url", "html"), folder)

    def page(name: str):
        digits = F.regexp_extract(name, r"^<urn:x-page:(-?\d+)>$", 1)
        return F.when(digits != "", digits.cast("long"))

    return read_archives(spark, folder, payloads=False).where("problem IS NULL").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))
