"""Licence notices, importance resampling and the conversation trie against plain versions."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reclab.llm import license_scan
from reclab.llm.conversation_trie import SpillingQueue, conversation_trie, numbered_turns
from reclab.llm.importance import (benchmark_like_documents, draw_documents, nth_largest,
                                   resample_towards)
from reclab.llm.license_rules import RULES
from tests.llm.rows import documents, frame

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


# ---------------------------------------------------------------------------------- licences

#: Invented notices, and what the rules must make of them.
NOTICES = {
    "Licensed under CC BY-NC 4.0. All rights reserved": "cc-by,cc-by-nc,reserved",
    "under the GNU General Public License, version 3 or later.": "gpl,gpl-3.0",
    "under the GNU Lesser General Public License v2.1": "gpl,lgpl-2.1",
    "Apache License, Version 2.0; MIT licence": "apache-2.0,mit",
    "BSD-3-Clause": "bsd-3-clause",
    "Copyright (c) 2019 2021 nobody": "copyright",
    "der Apache mit Lizenz": "",
    "CC/BY cc by": "cc-by",
}


def plain_notices(text):
    w, found = words(text), []
    rules = license_scan.read_rules(RULES)
    for i in range(len(w)):
        ahead = " ".join(w[i:i + license_scan.SPAN])
        hits = [(-len(m.group().split()), k, label) for k, (label, e) in enumerate(rules)
                if (m := re.match(f"(?:{e})(?= |$)", ahead))]
        if hits:
            found.append((i, i - min(hits)[0], min(hits)[2]))
    return [(s, e, x) for s, e, x in found if not any(
        s2 <= s and e <= e2 and (s2, e2) != (s, e) for s2, e2, _ in found)]


def test_license_scan(spark):
    long = "word " * 70_000 + "gnu gpl 3 " + "cc by sa " * 3000
    texts = [*NOTICES, *(r[1] for r in documents()), "all rights reserved " * 40, long]
    docs = spark.createDataFrame([(i, t, "mine", 1) for i, t in enumerate(texts)],
                                 "id long, text string, notices string, rule int")
    rows = {r["id"]: r for r in license_scan.scan_licenses(docs).collect()}
    for i, text in enumerate(texts):
        w, row = words(text), rows[i]
        places = sorted((k, label) for phrase, label in license_scan.PHRASES.items()
                        for k in range(len(w)) if w[k:k + len(phrase.split())] == phrase.split())
        assert row["n_words"] == len(w)
        assert [tuple(x) for x in row["places"]] == places
        if text is not long:
            notices = plain_notices(text)
            assert [tuple(x) for x in row["notices"]] == notices
            assert row["covered"] == len({k for s, e, _ in notices for k in range(s, e)})
    assert rows[len(texts) - 1]["covered"] == 9003
    assert len(license_scan.read_rules(RULES)) >= 200
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0


def test_document_licenses(spark, data_root):
    labels = {r["doc_id"]: r for r in
              license_scan.document_licenses(spark, f"{data_root}/odd").collect()}
    for doc_id, text in spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text").collect():
        found = {label for phrase, label in license_scan.PHRASES.items()
                 if f" {phrase} " in f" {' '.join(words(text))} "}
        assert labels[doc_id]["base_labels"] == ",".join(sorted(found))
        assert found <= set(labels[doc_id]["labels"].split(",")) | {""}
        assert 0 <= labels[doc_id]["score"] <= 1


def test_expected_labels(spark):
    docs = spark.createDataFrame([(t,) for t in NOTICES], "text string")
    for row in license_scan.scan_licenses(docs).collect():
        found = {x["label"] for x in [*row["places"], *row["notices"]]}
        assert ",".join(sorted(found)) == NOTICES[row["text"]]


# ---------------------------------------------------------------------------------- resampling

def plain_resample(docs, target, percent=25):
    def features(text):
        w = words(text)
        return w + [f"{a} {b}" for a, b in zip(w, w[1:])]
    bucket = lambda f: zlib.crc32(f.encode()) % 10_000
    s = Counter(bucket(f) for _, text in docs for f in features(text))
    t = Counter(bucket(f) for text in target for f in features(text))
    n_s, n_t = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t)))
    rows = []
    for doc_id, text in docs:
        f = features(text)
        weight = sum(gain(bucket(x)) for x in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(f), weight, weight + noise, None, len(words(text))])
    able = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


def test_resampling_equals_plain_version(spark):
    rows = documents(200)
    docs, target = frame(spark, rows), frame(spark, rows[40:50])
    got = resample_towards(docs, target).drop("text_key")
    expected = plain_resample([r[:2] for r in rows], [r[1] for r in rows[40:50]])
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected
    drawn = {(r[0], r[4]) for r in expected if r[4]}
    assert {r["doc_id"] for r in draw_documents(docs, target).collect()} == {i for i, _ in drawn}
    assert resample_towards(docs.limit(0), target).count() == 0
    assert resample_towards(docs.limit(1), target.limit(0)).where("rank IS NOT NULL").count() == 0


def test_benchmark_like_documents(spark, data_root):
    path = f"{data_root}/odd"
    docs = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    target = [r[0] for r in spark.read.parquet(f"{path}/benchmark.parquet").select("text").collect()]
    got = sorted((tuple(r) for r in benchmark_like_documents(spark, path).collect()), key=str)
    assert got == plain_resample(docs, target)


@pytest.mark.parametrize("n", [1, 2, 499, 2500, 5000])
def test_selection(spark, n):
    values = spark.range(5000).select(F.expr("(id * id) % 701 - 300").alias("v")).repartition(7)
    expected = sorted(((i * i) % 701 - 300 for i in range(5000)), reverse=True)
    assert nth_largest(values, "v", n, gathered=10) == expected[n - 1]


# ---------------------------------------------------------------------------------- conversations

def plain_trie(convs):
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    parents = {k[:-1] for k in members if k}
    rows = []
    for node, inside in members.items():
        below = [k for k in members if k[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(inside) if len(convs[c]) == len(node))
        rows.append((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside),
                     sum(len(k) == len(node) + 1 for k in below), sum(k not in parents for k in below),
                     sum((len(members[k]) - 1) * len(k[-1][1]) for k in below if k),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard_convs", [1, 3, 1000])
def test_trie_equals_plain_version(spark, shard_convs):
    """Invented chat turns: shared openings, nested and repeated conversations, and odd rows."""
    rows = [(c, t, "user" if t % 2 else None, f"turn {t} " + "x" * (c >> t & 1) * t)
            for c in range(40) for t in range(c % 7)]
    rows += [(100, t, "user", "so on " * t) for t in range(30)]
    rows += [(101, t, "user", "so on " * t) for t in range(30)]
    rows += [(5, None, "system", None), (5, None, "a", ""), (6, 0, "a", "again"), (6, 0, "a", "again")]
    convs = {c: [] for c in range(40)}
    for c, t, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        convs.setdefault(c, []).append((role or "", text or ""))
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's")],
                                  "conv_id long, turn long, role string, text string")
    listed = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    got = conversation_trie(numbered_turns(turns), listed, shard_convs)
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain_trie(convs)


def test_empty_trie(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie(numbered_turns(turns)).count() == 0


def test_queue_spills():
    queue = SpillingQueue(limit=10)
    for i in range(500):
        queue.push((i * 7 % 50,), 1, i)
    assert len(queue.runs) > 10
    assert [queue.take((k,)) for k in range(50)] == [
        (10, sum(i for i in range(500) if i * 7 % 50 == k)) for k in range(50)]
