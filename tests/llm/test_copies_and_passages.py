"""Exact copies, near duplicates and repeated passages against brute force."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest

from reclab.llm import near_duplicates, repeated_passages
from reclab.llm.exact_dedup import DOCUMENT_COPIES_SQL, document_copies, drop_copies, find_copies
from tests.frames import assert_same_rows, duck
from tests.llm.rows import documents, frame


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_copies_match_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(document_copies(spark, data_dir).toPandas(),
                     duck(data_dir).execute(DOCUMENT_COPIES_SQL).df())


def test_copies_without_all_digests(spark):
    rows = documents()
    sizes = Counter(fold(r[1]) for r in rows)
    found = find_copies(frame(spark), slots=64).collect()
    assert len(found) == len(rows)
    assert sum(r["kept"] for r in found) == len(sizes)
    assert sorted(r["group_size"] for r in found) == sorted(sizes[fold(r[1])] for r in rows)


def test_drop_copies_keeps_one_whole_row_of_each_text(spark):
    kept = drop_copies(frame(spark))
    assert kept.columns == frame(spark).columns
    texts = [fold(r["text"]) for r in kept.collect()]
    assert sorted(texts) == sorted({fold(r[1]) for r in documents()})


def linked(rows, threshold=0.8):
    """Links and smallest connected id of each row, from all pairs."""
    sets = []
    for r in rows:
        words = re.findall(r"[^\W_]+", (r[1] or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links, label = [0] * len(rows), list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) / len(a | b) >= threshold:
                links[i] += 1
                links[j] += 1
                label = [label[j] if x == label[i] else x for x in label]
    first = {x: min((r[0] for r, y in zip(rows, label) if y == x and r[0] is not None), default=None)
             for x in label}
    return sorted((str(r[0]), str(first[x]), n) for r, x, n in zip(rows, label, links))


@pytest.mark.parametrize("block", [1024, 2])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    base = documents()[40][1] or "some words " * 20
    rows = documents() + [(100 + i, f"{base} more{i}", "a", None, 0, "z") for i in range(9)]
    found = near_duplicates.near_duplicates(frame(spark, rows)).collect()
    assert sorted((str(r["doc_id"]), str(r["group_id"]), r["links"]) for r in found) == linked(rows)


def test_dropping_near_duplicates_keeps_clean_documents(spark):
    kept = near_duplicates.drop_near_duplicates(frame(spark))
    assert kept.columns == frame(spark).columns
    groups = {(str(g)) for _, g, _ in linked(documents())}
    assert groups <= {str(r["doc_id"]) for r in kept.collect()}


def without_repeats(rows, length):
    texts = [(r[1] or "").encode() for r in rows]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for row, t in zip(rows, texts):
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = True
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        kept = bytes(np.frombuffer(t, np.uint8)[~gone])
        out.append((str(row[0]), len(t), int(gone.sum()), spans, hashlib.md5(kept).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("length,group", [(100, 5000), (17, 5000), (5, 3)])
def test_repeated_passages_match_all_windows(spark, monkeypatch, length, group):
    monkeypatch.setattr(repeated_passages, "RUNS_PER_GROUP", group)
    found = repeated_passages.remove_repeated_passages(frame(spark), length=length).collect()
    assert sorted((str(r["doc_id"]), r["n_bytes"], r["n_removed"], r["n_spans"],
                   hashlib.md5(r["kept"]).hexdigest()) for r in found) == without_repeats(
        documents(), length)


def test_empty_tables(spark):
    none = frame(spark, [])
    for operator in (find_copies, drop_copies, near_duplicates.near_duplicates,
                     near_duplicates.drop_near_duplicates,
                     repeated_passages.remove_repeated_passages):
        assert operator(none).count() == 0
