"""Removal of passages that occur more than once in a corpus, exact to the byte.

A window is a string of ``length`` bytes. Sorting every window of a corpus is out of reach, so the
work is cut by content first. The *anchor* of a window is the place of its least k-gram hash,
which only depends on the window's own bytes: equal windows have equal anchors at equal distance.
Neighbouring windows mostly share one anchor, and form a *run* that is one short string. Equal
runs settle all of their windows at once, a run whose anchor text is unique has no repeated
window, and only the runs left, which hold the ends of repeated passages, are compared window by
window. Their prefixes are refined by doubling up to the full length and sorted, so that equal
windows become neighbours.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reclab.llm.common import marked, text_slices, written
from reclab.sources.tables import read_table

#: Bytes of the k-grams that anchors are chosen by.
GRAM = 16
#: Runs that are compared in one group on average. An anchor with more is split by fingerprint.
RUNS_PER_GROUP = 5_000

_FACTORS = np.random.default_rng(5).integers(1, 1 << 62, 40, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def prefix_fingerprints(text: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit fingerprint of the ``length`` bytes from each position on, by prefix doubling."""
    power, size, level = text.astype(np.uint64) + np.uint64(1), 1, 0
    whole, covered = None, 0
    while True:
        if length & size:
            if whole is None:
                whole = power
            else:
                n = len(text) - covered - size + 1
                whole = whole[:n] * _FACTORS[level + 20] + power[covered:covered + n]
            covered += size
        if covered == length:
            return whole
        power = power[:-size] * _FACTORS[level] + power[size:]
        power ^= power >> np.uint64(29)
        size, level = 2 * size, level + 1


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    padded = np.concatenate([values, np.full(-len(values) % width, ~np.uint64(0))])
    rows = padded.reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(after[:n], before[width - 1:width - 1 + n])


def anchored_runs(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray, length: int):
    """The runs of several texts laid end to end: for each run its text, its first window's place
    in ``text``, its number of windows, and the fingerprint of its anchor."""
    gram = min(GRAM, length)
    grams = prefix_fingerprints(text, gram)
    mixed = grams * _FACTORS[39]
    place = np.uint64((1 << 32) - 1)
    keys = (mixed & ~place) | np.arange(len(grams), dtype=np.uint64)  # of equal hashes the first
    anchor = _sliding_minimum(keys, length - gram + 1) & place
    # Runs end where the anchor changes and where a text ends; windows across two texts are none.
    long = np.flatnonzero(sizes >= length)
    ends = (starts + sizes - length + 1)[long]
    cuts = np.unique(np.concatenate([np.flatnonzero(anchor[1:] != anchor[:-1]) + 1, starts[long],
                                     ends]))
    owner = np.searchsorted(starts[long], cuts, side="right") - 1
    valid = (owner >= 0) & (cuts < ends[owner])
    width = np.diff(np.append(cuts, len(anchor)))
    first = cuts[valid]
    return long[owner[valid]], first, width[valid], grams[anchor[first].astype(np.int64)]


def _laid_out(column: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray]:
    parts = [(x or "").encode() for x in column.to_pylist()]
    sizes = np.array([len(p) for p in parts], np.int64)
    return b"".join(parts), np.cumsum(sizes) - sizes, sizes


def repeated_windows(prints: np.ndarray) -> np.ndarray:
    """Which of the fingerprints occur more than once."""
    order = np.argsort(prints)
    same = prints[order[1:]] == prints[order[:-1]]
    found = np.zeros(len(prints), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def compare_runs(table: pa.Table, length: int) -> pa.Table:
    """The repeated windows of a group of runs, as ranges: begin and number of windows."""
    prints, places, rows = [], [], []
    whole = table.column("run").to_pylist()
    known, offsets = table.column("prints").to_pylist(), table.column("offsets").to_pylist()
    for i, run in enumerate(whole):
        if run is None:
            prints.append(np.frombuffer(known[i], np.uint64))
            places.append(np.frombuffer(offsets[i], np.int32))
        else:
            prints.append(prefix_fingerprints(np.frombuffer(run, np.uint8), length))
            places.append(np.arange(len(prints[-1]), dtype=np.int32))
        rows.append(np.full(len(prints[-1]), i, np.int32))
    found = repeated_windows(np.concatenate(prints))
    row, place = np.concatenate(rows)[found], np.concatenate(places)[found]
    first = np.ones(len(row), bool)
    first[1:] = (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)
    at = np.flatnonzero(first)
    width = np.diff(np.append(at, len(row)))
    chosen = table.select(["id", "text_key"]).take(pa.array(row[at]))
    begin = table.column("begin").to_numpy()[row[at]] + place[at]
    return chosen.append_column("begin", pa.array(begin, pa.int64())).append_column(
        "width", pa.array(width, pa.int64()))


def cut_ranges(data: bytes, ranges: list[tuple[int, int]], length: int) -> tuple[bytes, int]:
    """``data`` without the bytes of the repeated windows, and the number of removed stretches.
    ``ranges`` holds the first window and the number of windows of each range."""
    kept, at, spans, end = [], 0, 0, -1
    for begin, width in sorted(ranges):
        if begin > end:
            kept.append(data[at:begin])
            spans += 1
        end = max(end, begin + width - 1 + length)
        at = end
    kept.append(data[at:])
    return b"".join(kept), spans


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             length: int = 400) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Returns one row per row of ``docs``: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed stretches) and ``kept``, the remaining bytes. Texts are taken as UTF-8 and judged as
    they were given; a cut may fall within a character, which is why ``kept`` is binary. Strings
    never cross documents, overlaps count, and the other place may lie in the same document.

    Null texts count as empty. Texts shorter than ``length`` stay as they are. Repeated rows are
    copies of each other. An empty table gives an empty result.
    """
    kind = dict(docs.dtypes)[id_col]
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    who, key = f"id {kind}, text_key long", [F.col("id"), F.col("text_key")]

    def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=1 << 19):
            data, starts, sizes = _laid_out(batch.column("text"))
            if sizes.max(initial=0) < length:
                continue
            text, first, width, anchor = anchored_runs(np.frombuffer(data, np.uint8), starts, sizes,
                                                       length)
            digests = [hashlib.blake2b(data[a:b], digest_size=8).digest()
                       for a, b in zip(first.tolist(), (first + width + length - 1).tolist())]
            row = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(row), batch.column("text_key").take(row),
                 pa.array(first - starts[text]), pa.array(width, pa.int64()),
                 pa.array(anchor.view(np.int64)),
                 pa.array(np.frombuffer(b"".join(digests), np.int64))],
                ["id", "text_key", "begin", "width", "anchor", "digest"])

    runs = written(rows.where(F.octet_length("text") >= length).mapInArrow(
        runs_of, f"{who}, begin long, width long, anchor long, digest long"), "runs")
    place = ["id", "text_key", "begin", "width"]
    strings = runs.groupBy("anchor", "digest").agg(
        F.count("*").alias("times"), F.min(F.struct(*place)).alias("one"))
    # Anchors where a run stands alone although its anchor text occurs in other runs too.
    mixed = (runs.groupBy("anchor").agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
             .where("low <> high").select("anchor"))
    open_ = written(strings.join(mixed, "anchor").select("anchor", "times", "one.*"), "open-runs")
    parts = open_.groupBy("anchor").agg(
        F.ceil(F.count("*") / RUNS_PER_GROUP).cast("int").alias("parts"))
    groups = max(1, open_.count() // RUNS_PER_GROUP)
    asked = (open_.join(parts, "anchor").withColumn("shard", F.pmod("anchor", F.lit(groups)))
             .groupBy("id", "text_key").agg(F.collect_list(
                 F.struct("begin", "width", "anchor", "parts", "shard")).alias("runs")))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            out = {name: [] for name in ("row", "group", "part", "begin", "run", "prints", "offsets")}

            def add(*values) -> None:
                for column, value in zip(out.values(), values):
                    column.append(value)

            for i, (text, wanted) in enumerate(zip(batch.column("text").to_pylist(),
                                                   batch.column("runs").to_pylist())):
                data = text.encode()
                for r in wanted:
                    run = data[r["begin"]:r["begin"] + r["width"] + length - 1]
                    if r["parts"] == 1:
                        add(i, r["shard"], -1, r["begin"], run, None, None)
                        continue
                    prints = prefix_fingerprints(np.frombuffer(run, np.uint8), length)
                    part = prints % np.uint64(r["parts"])
                    for p in np.unique(part):
                        some = np.flatnonzero(part == p)
                        add(i, r["anchor"], int(p), r["begin"], None, prints[some].tobytes(),
                            some.astype(np.int32).tobytes())
            row = pa.array(out.pop("row"), pa.int64())
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(row), batch.column("text_key").take(row),
                 *(pa.array(v, k) for v, k in zip(out.values(), kinds))],
                ["id", "text_key", *out])

    compared = (marked(rows, key, asked)[0].where("runs IS NOT NULL")
                .mapInArrow(extracted, f"{who}, group long, part int, begin long, run binary, "
                                       "prints binary, offsets binary")
                .groupBy("group", "part")
                .applyInArrow(lambda table: compare_runs(table, length),
                              f"{who}, begin long, width long"))
    copied = runs.join(strings.where("times > 1").select("anchor", "digest"), ["anchor", "digest"])
    marks = written(copied.select(*place).unionByName(compared).groupBy("id", "text_key").agg(
        F.collect_list(F.struct("begin", "width")).alias("runs")), "repeated")

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            kept, spans, sizes = [], [], []
            for text, ranges in zip(batch.column("text").to_pylist(),
                                    batch.column("runs").to_pylist()):
                data = text.encode()
                rest, n = cut_ranges(data, [(r["begin"], r["width"]) for r in ranges or []], length)
                kept.append(rest)
                spans.append(n)
                sizes.append(len(data))
            n_bytes = pa.array(sizes, pa.int64())
            n_removed = pa.array([n - len(k) for n, k in zip(sizes, kept)], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), n_bytes, n_removed, pa.array(spans, pa.int64()),
                 pa.array(kept, pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    size = F.octet_length("text").cast("long")
    touched, others = marked(rows, key, marks)
    cut = touched.mapInArrow(
        removed, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    zero = F.lit(0).cast("long")
    whole = others.select(
        "id", size.alias("n_bytes"), zero.alias("n_removed"), zero.alias("n_spans"),
        F.col("text").cast("binary").alias("kept"))
    return cut.unionByName(whole).withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated strings of 400 bytes takes from each document and leaves of it."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return remove_repeated_passages(docs, length=400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
