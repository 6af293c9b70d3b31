"""Web archives: round trips, revisits and salvage; and the pipeline over all stages."""

import gzip
import hashlib
import os

import corpus_pipeline
from reclab.llm.warc import payload_of, read_archives, salvage_records, write_pages


def archive(payloads):
    """Records as an archive holds them; made up for the test."""
    out = []
    for i, body in enumerate(payloads):
        head = (f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x-page:{i}>\r\n"
                f"WARC-Payload-Digest: sha1:{hashlib.sha1(body).hexdigest()}\r\n"
                f"Content-Length: {len(body)}\r\n\r\n").encode()
        out.append(head + body + b"\r\n\r\n")
    return out


PAYLOADS = [b"first", b"", b"WARC/1.1 inside a payload\r\n\r\n", b"\x1f\x8b\x08 not a member", b"last"]


def test_whole_archives_are_read_completely():
    for data in (b"".join(archive(PAYLOADS)), b"".join(map(gzip.compress, archive(PAYLOADS))),
                 gzip.compress(b"".join(archive(PAYLOADS)))):
        found = list(salvage_records(data))
        assert [payload_of(r) for r in found] == PAYLOADS and not any(r.problem for r in found)
    assert list(salvage_records(b"")) == []


def test_damaged_archives_give_all_other_records():
    # Deliberately corrupted bytes: a record loses a byte, another one changes, junk comes between.
    for pack in (bytes, gzip.compress):
        parts = [pack(r) for r in archive([b"a" * 50, b"b" * 50, b"c" * 50, b"d" * 50])]
        parts[1] = parts[1][:-20] + parts[1][-18:]
        parts[2] += b"junk between records"
        data = b"".join(parts)
        found = list(salvage_records(data))
        good = [payload_of(r)[:1] for r in found if not r.problem]
        gaps = [(r.offset, r.length) for r in found if r.problem]
        assert good == [b"a", b"c", b"d"]
        assert gaps == [(len(parts[0]), len(parts[1])),
                        (len(data) - len(parts[3]) - 20, 20)]
    changed = archive([b"x" * 20])[0].replace(b"xxxx\r\n", b"xxxy\r\n")
    assert [r.problem for r in salvage_records(changed)] == ["payload does not match its digest"]


def test_damaged_member_gives_its_readable_records():
    # Deliberately corrupted bytes: one member holds all records, and only its checksum is wrong.
    data = bytearray(gzip.compress(b"".join(archive(PAYLOADS))))
    data[-8] ^= 1
    found = list(salvage_records(bytes(data)))
    assert [payload_of(r) for r in found if not r.problem] == PAYLOADS
    assert [r.offset for r in found if r.problem] == [0]


def test_pages_come_back_with_revisits(spark, scratch):
    long = "é" * 600
    pages = [(1, "http://a/", long), (2, "http://a/b c\r\n", "short"), (3, None, "short"), (4, "u", None),
             (7, "u", long), (5, "u", long), (None, "u", "no id"), (8, "u", "<p>\r\n\r\nWARC/1.1\r\n")]
    write_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/w")
    found = read_archives(spark, f"{scratch}/w").collect()
    assert not any(r["problem"] for r in found) and len(found) == len(pages)
    by = {r["record_id"]: r for r in found}
    for key, _, html in pages:
        r = by[f"<urn:x-page:{'' if key is None else key}>"]
        body = (html or "").encode()
        revisit = key in (1, 5)
        assert (r["payload_digest"], r["payload_bytes"]) == (hashlib.sha1(body).hexdigest(), len(body))
        assert r["record_type"] == ("revisit" if revisit else "response")
        assert r["refers_to"] == ("<urn:x-page:7>" if revisit else None)
        assert revisit or bytes(r["payload"]) == body


def test_archives_are_bounded_by_bytes(spark, scratch):
    pages = [(i, None, chr(97 + i % 26) * n) for i, n in enumerate([0, 5, 90, 99, 101] * 20 + [2000, 7000])]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    write_pages(table, f"{scratch}/w", records_per_file=10, archive_bytes=1000)
    held = {}
    for r in read_archives(spark, f"{scratch}/w").collect():
        held.setdefault(r["archive"], []).append(r["payload_bytes"])
    assert sorted(n for sizes in held.values() for n in sizes) == sorted(len(p[2]) for p in pages)
    assert all(len(s) <= 10 and (len(s) == 1 or sum(s) <= 1000) for s in held.values())
    write_pages(table.limit(0), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").count() == 0


def test_pipeline_stages(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    columns, before = docs.columns, docs.count()
    result = corpus_pipeline.run(spark, os.path.join(data_root, "odd"))
    assert 4 <= len(corpus_pipeline.STAGES) <= 5
    assert set(columns) - {"text"} <= set(result.columns) and 0 < result.count() < 3 * before
    assert result.where("size(token_ids) = 0").count() == 0
