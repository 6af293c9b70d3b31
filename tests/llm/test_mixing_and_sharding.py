"""Source mixtures and random shards: exact sums, bounds and uniformity."""

import re
from collections import Counter, defaultdict

import numpy as np

from reclab.llm.mixing import mix_sources, take_mixture
from reclab.llm import sharding
from reclab.llm.sharding import communication_matrix, draw_hypergeometric, shuffle_into_shards
from tests.llm.rows import documents, frame


def words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def test_mixture_reaches_its_targets(spark):
    rows = documents(400)
    found = mix_sources(frame(spark, rows)).collect()
    assert sorted(r["size"] for r in found) == sorted(words(r[1]) for r in rows)
    by = defaultdict(list)
    for r in found:
        by[r["source"]].append(r)
        assert r["taken"] in {n * r["size"] for n in range(4)}
    total = sum(r["size"] for r in found)
    assert abs(sum(rs[0]["target"] for rs in by.values()) - total) < 1e-6 * total
    for source, rs in by.items():
        size = sum(r["size"] for r in rs)
        assert size == rs[0]["source_size"] and rs[0]["target"] <= 3 * size + 1e-6
        assert abs(sum(r["taken"] for r in rs) - rs[0]["target"]) <= max(r["size"] for r in rs) / 2
    # In code point order with null last, the weights 1, 2, 3, 1 hold between unfilled sources.
    target = [by[s][0]["target"] / w for s, w in (("a", 1), ("b", 2), ("ß", 3), (None, 1))]
    free = [t for t, s in zip(target, ("a", "b", "ß", None))
            if by[s][0]["target"] < 3 * by[s][0]["source_size"] - 1e-6]
    assert np.allclose(free, free[0])


def test_taken_rows_are_those_of_the_mixture(spark):
    docs = frame(spark, documents(200))
    copies, served = Counter(), []
    for r in mix_sources(docs).collect():
        copies[r["doc_id"]] += r["copies"]
        assert len(r["finish_times"]) == r["copies"]
        served += [(time, r["doc_id"] or -1) for time in r["finish_times"]]
    taken = take_mixture(docs)
    assert taken.columns == docs.columns
    found = [r["doc_id"] for r in taken.collect()]
    assert Counter(found) == +copies and max(copies.values()) > 1
    assert [i or -1 for i in found] == [i for _, i in sorted(served)]


def test_shards_are_equal_and_complete(spark):
    rows = documents(200)
    docs = frame(spark, rows).withColumnRenamed("slot", "place")
    dealt = shuffle_into_shards(docs, shards=7)
    assert dealt.columns == [*docs.columns, "shard", "slot"]
    found = dealt.collect()
    assert Counter(tuple(r)[:-2] for r in found) == Counter(rows)
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    sizes = [len(s) for s in slots.values()]
    assert len(slots) == 7 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_with_the_most_blocks(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_BLOCK", 10)
    monkeypatch.setattr(sharding, "MOST_BLOCKS", 3)
    found = shuffle_into_shards(spark.range(500), shards=4).collect()
    assert Counter(r["shard"] for r in found) == {s: 125 for s in range(4)}
    assert len({r["id"] for r in found}) == len({(r["shard"], r["slot"]) for r in found}) == 500


def test_matrix_has_exact_margins_and_the_right_mean():
    blocks, shards = [50, 0, 7, 943], [500, 300, 200]
    drawn = np.array([communication_matrix(blocks, shards, seed) for seed in range(300)])
    assert (drawn.sum(axis=2) == blocks).all() and (drawn.sum(axis=1) == shards).all()
    assert np.allclose(drawn.mean(axis=0), np.outer(blocks, shards) / 1000, atol=0.6)
    rng = np.random.default_rng(0)
    values = [draw_hypergeometric(rng, 30, 70, 20) for _ in range(4000)]
    assert abs(np.mean(values) - 6) < 0.15 and abs(np.var(values) - 20 * .3 * .7 * 80 / 99) < 0.3
    assert 0 < draw_hypergeometric(rng, 10 ** 11, 10 ** 11, 10 ** 10) < 10 ** 10


def test_empty_tables(spark):
    none = frame(spark, [])
    assert mix_sources(none).count() == take_mixture(none).count() == 0
    assert shuffle_into_shards(none).count() == 0
