"""Language identification with a bidirectional gated recurrent network over bytes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reclab.llm.common import small_slices, uniform
from reclab.sources.tables import read_table

UNKNOWN = "und"
#: Longest byte sequence that the network reads at once; longer words are read in parts.
SEQUENCE_BYTES = 32


# ---------------------------------------------------------------------------------- network

def _gates(p: dict, side: str, x: np.ndarray, h: np.ndarray):
    """Update gate, reset gate, candidate and its recurrent part for one step."""
    n = h.shape[1]
    a, b = p[side + "x"][x], h @ p[side + "h"]
    z = 0.5 + 0.5 * np.tanh(0.5 * (a[:, :n] + b[:, :n]))
    r = 0.5 + 0.5 * np.tanh(0.5 * (a[:, n:2 * n] + b[:, n:2 * n]))
    return z, r, np.tanh(a[:, 2 * n:] + r * b[:, 2 * n:]), b[:, 2 * n:]


def _states(p: dict, side: str, x: np.ndarray, trace: list | None = None) -> np.ndarray:
    """Hidden states of one direction, (sequence, position, unit), in text order."""
    h = np.zeros((len(x), p[side + "h"].shape[0]), np.float32)
    out = np.empty((*x.shape, h.shape[1]), np.float32)
    steps = range(x.shape[1]) if side == "f" else range(x.shape[1] - 1, -1, -1)
    for t in steps:
        z, r, c, u = _gates(p, side, x[:, t], h)
        if trace is not None:
            trace.append((t, h, z, r, c, u))
        h = c + z * (h - c)
        out[:, t] = h
    return out


def _probabilities(p: dict, both: np.ndarray) -> np.ndarray:
    scores = both @ p["out"] + p["bias"]
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def label_positions(p: dict, x: np.ndarray) -> np.ndarray:
    """Language probabilities at every position of equally long byte sequences."""
    return _probabilities(p, np.concatenate([_states(p, "f", x), _states(p, "b", x)], axis=2))


def loss_and_gradients(p: dict, x: np.ndarray, y: np.ndarray) -> tuple[float, dict]:
    """Mean cross-entropy over all positions and its gradients, back-propagated through time."""
    traces = {"f": [], "b": []}
    both = np.concatenate([_states(p, s, x, traces[s]) for s in "fb"], axis=2)
    q = _probabilities(p, both)
    rows = np.arange(len(x))[:, None], np.arange(x.shape[1])[None, :], y[:, None]
    loss = -np.log(q[rows] + 1e-9).mean()
    q[rows] -= 1
    q /= x.size
    g = {"out": np.einsum("stu,stl->ul", both, q), "bias": q.sum(axis=(0, 1))}
    into = q @ p["out"].T
    units = both.shape[2] // 2
    for side, part in (("f", into[:, :, :units]), ("b", into[:, :, units:])):
        gx, gh = np.zeros_like(p[side + "x"]), np.zeros_like(p[side + "h"])
        carried = np.zeros((len(x), units), np.float32)
        for t, h, z, r, c, u in reversed(traces[side]):
            d = part[:, t] + carried
            dc = d * (1 - z) * (1 - c * c)
            da = np.concatenate([d * (h - c) * z * (1 - z), dc * u * r * (1 - r), dc], axis=1)
            db = da.copy()
            db[:, 2 * units:] *= r
            np.add.at(gx, x[:, t], da)
            gh += h.T @ db
            carried = d * z + db @ p[side + "h"].T
        g |= {side + "x": gx, side + "h": gh}
    return float(loss), g


def train_network(words: list[bytes], labels: np.ndarray, n_labels: int, units: int = 16,
                  steps: int = 1000, batch: int = 512, rate: float = 0.01,
                  seed: int = 0) -> dict:
    """Fit the network to labelled byte sequences with Adam; each batch has one length."""
    rng = np.random.default_rng(seed)
    shapes = {"fx": (256, 3 * units), "fh": (units, 3 * units), "bx": (256, 3 * units),
              "bh": (units, 3 * units), "out": (2 * units, n_labels), "bias": (n_labels,)}
    p = {k: rng.normal(0, 0.2, s).astype(np.float32) for k, s in shapes.items()}
    mean, var = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    sizes = np.array([len(w) for w in words])
    groups = {n: np.flatnonzero(sizes == n) for n in np.unique(sizes)}
    lengths = np.array(list(groups))
    share = np.array([len(groups[n]) * n for n in lengths], float)
    for step in range(1, steps + 1):
        n = rng.choice(lengths, p=share / share.sum())
        chosen = rng.choice(groups[n], min(batch, len(groups[n])), replace=False)
        x = np.frombuffer(b"".join(words[i] for i in chosen), np.uint8).reshape(len(chosen), n)
        _, g = loss_and_gradients(p, x, labels[chosen])
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, v in g.items():
            mean[k] += 0.1 * (v - mean[k])
            var[k] += 0.01 * (v * v - var[k])
            p[k] -= pace * (mean[k] / (1 - 0.9 ** step)) / (
                np.sqrt(var[k] / (1 - 0.99 ** step)) + 1e-8)
    return p


# ---------------------------------------------------------------------------------- documents

@dataclass
class LanguageModel:
    """A trained network and the languages its outputs stand for; without any, it knows none.

    The network's last output, after those of the languages, stands for none of them.
    """

    languages: list[str]
    network: dict | None

    def word_sums(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per word, the sum of the probabilities over its positions, and the word's length."""
        data = pc.cast(words, pa.binary())
        sizes = pc.binary_length(data).to_numpy(zero_copy_only=False).astype(np.int64)
        text = np.frombuffer(b"".join(data.to_pylist()), np.uint8)
        starts = np.cumsum(sizes) - sizes
        parts = -(-sizes // SEQUENCE_BYTES)
        word = np.repeat(np.arange(len(sizes)), parts)
        nth = np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)
        begin = starts[word] + nth * SEQUENCE_BYTES
        length = np.minimum(SEQUENCE_BYTES, sizes[word] - nth * SEQUENCE_BYTES)
        sums = np.zeros((len(sizes), len(self.languages) + 1), np.float32)
        for n in np.unique(length):
            same = np.flatnonzero(length == n)
            for some in np.array_split(same, -(-len(same) * n // 50_000)):
                x = text[begin[some][:, None] + np.arange(n)]
                np.add.at(sums, word[some], label_positions(self.network, x).sum(axis=1))
        return sums, sizes

    def predict(self, texts: pa.Array, any_script: bool) -> tuple[np.ndarray, np.ndarray]:
        """Most probable language of each text, as an index, and its mean probability. Unless
        ``any_script``, the index after the last language may win, which means none of them."""
        parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        doc = pc.list_parent_indices(parts).to_numpy()
        seen = parts.flatten().dictionary_encode()
        sums, sizes = self.word_sums(seen.dictionary)
        word = seen.indices.to_numpy()
        pooled = np.stack([np.bincount(doc, sums[word, k], len(texts))
                           for k in range(len(self.languages) + 1)], axis=1)
        total = np.bincount(doc, sizes[word], len(texts))
        pooled /= np.maximum(total, 1)[:, None]
        if any_script:
            pooled = pooled[:, :-1]
        return pooled.argmax(axis=1), np.clip(pooled.max(axis=1), 0, 1)


def foreign_words(words: list[bytes], n: int, seed: int = 0) -> list[bytes]:
    """``n`` random words in scripts that ``words`` do not use, as examples of no known language.

    Scripts are told apart by the first byte of their letters. One that fewer than one word in a
    thousand holds counts as not used, so that single quotations do not make it known. Latin
    letters are never drawn: unusual words of a known language would look like them.
    """
    held = Counter(byte for word in words for byte in set(word))
    scripts: dict[int, list[str]] = {}
    for letter in filter(str.isalpha, map(chr, range(0x370, 0xD800))):
        scripts.setdefault(letter.encode()[0], []).append(letter)
    unused = [letters for byte, letters in scripts.items() if held[byte] * 1000 < len(words)]
    if not unused:
        return []
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(unused[rng.integers(len(unused))], rng.integers(1, 5))).encode()
            for _ in range(n)]


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                         docs_per_language: int = 400, words_per_doc: int = 50,
                         **settings) -> LanguageModel:
    """Train on a bounded sample of labelled rows; every non-null label becomes a language.

    At most ``docs_per_language`` different texts of each language are drawn by a hash, however
    often they occur, and at most ``words_per_doc`` words of each, evenly spaced over it. Rows without a label or
    text are left out. Without any labelled row the model knows no language. Random words in
    other scripts teach the network what is in none of the languages.
    """
    # Each level holds texts whose hash lies within an eighth of a power of two, the rarest last.
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
        F.xxhash64(F.lit(7), text_col).alias("key"),
        F.floor(-8 * F.log2(uniform(text_col, seed=7) + 2.0 ** -53)).cast("int").alias("level"))
    counts: dict[str, dict[int, int]] = {}
    for lang, level, count in (rows.select("lang", "level", "key").distinct()
                               .groupBy("lang", "level").count().collect()):
        counts.setdefault(lang, {})[level] = count
    if not counts:
        return LanguageModel([], None)
    languages, least = sorted(counts), {}
    for lang, held in counts.items():
        drawn, least[lang] = 0, max(held)
        for level in sorted(held, reverse=True):
            drawn += held[level]
            if drawn > docs_per_language:
                break
            least[lang] = level
    bounds = F.create_map(*[F.lit(x) for lang in languages for x in (lang, least[lang])])
    words = F.split(F.trim("text"), r"\s+")
    stride = F.greatest(F.ceil(F.size("words") / words_per_doc), F.lit(1))
    sample = (rows.where(F.col("level") >= bounds[F.col("lang")])
              .select("lang", "key", words.alias("words"))
              .select("lang", "key", F.filter("words", lambda w, i: i % stride == 0).alias("words"))
              .dropDuplicates(["lang", "key"]).select("lang", F.explode("words").alias("word"))
              .where(r"word RLIKE '\\p{L}'")
              .select("lang", F.expr(f"substring(CAST(word AS BINARY), 1, {SEQUENCE_BYTES})")
                      .alias("word")))
    found = sorted((bytes(r["word"]), r["lang"]) for r in sample.collect())
    if not found:
        return LanguageModel([], None)
    words = [word for word, _ in found]
    foreign = foreign_words(words, -(-len(words) // len(languages)))
    labels = np.array([languages.index(lang) for _, lang in found]
                      + [len(languages)] * len(foreign))
    return LanguageModel(languages, train_network(words + foreign, labels, len(languages) + 1,
                                                  **settings))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                       lang_col: str = "lang_pred", score_col: str = "score",
                       any_script: bool = True) -> DataFrame:
    """Add the predicted language and its score to ``docs``, from every byte of each text.

    The network labels every position of every word; a document's probabilities are their means.
    Words that repeat within a batch are labelled once. Every text with a letter gets one of the
    model's languages, unless ``any_script`` is false: then texts that are most probably in none
    of them are ``und``. Null texts and texts without a letter are ``und`` with score 0, and so is
    everything if the model knows no language. Other columns stay as they are, but columns that
    already bear the added names are replaced. Texts of any length are read whole.
    """
    spark = docs.sparkSession
    rest = docs.drop(lang_col, score_col)
    if not model.languages:
        return rest.withColumns({lang_col: F.lit(UNKNOWN), score_col: F.lit(0.0)})
    shared = spark.sparkContext.broadcast((model.languages, model.network))
    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LanguageModel(*shared.value)
        names = pa.array([*known.languages, UNKNOWN])
        for batch in small_slices(batches, text_col):
            best, score = known.predict(batch.column(text_col), any_script)
            letters = batch.column("_has_letter").to_numpy(zero_copy_only=False).astype(bool)
            out = batch.drop_columns(["_has_letter"])
            out = out.append_column(lang_col, names.take(
                pa.array(np.where(letters, best, len(known.languages)))))
            yield out.append_column(score_col, pa.array(np.where(letters, score, 0.0)))

    schema = rest.withColumns({lang_col: F.lit(""), score_col: F.lit(0.0)}).schema
    return rest.withColumn("_has_letter", has_letter).mapInArrow(predicted, schema)


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` without null texts, texts without a letter and texts that the model finds to be in
    none of its languages. A model that knows no language rejects no text with a letter."""
    if not model.languages:
        return docs.where(F.col(text_col).rlike(r"\p{L}"))
    found = identify_languages(docs, model, text_col, "_language", "_score", any_script=False)
    return found.where(F.col("_language") != UNKNOWN).drop("_language", "_score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    rows = docs.withColumn("held_out", held_out)
    model = train_language_model(rows.where("NOT held_out"))
    return identify_languages(rows.drop("lang"), model).select(
        "doc_id", "held_out", "lang_pred", "score")
