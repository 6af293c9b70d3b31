"""Token ids and counts against the tokenizers' own libraries, languages and neighbours."""

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from reclab.llm import language_id, sentence_pieces, token_counts
from reclab.llm.nearest_vectors import nearest_vectors
from tests.llm.rows import documents, frame

ODD_TEXTS = [" ", "  a  b", "aaaa" * 200, "é" * 300, " " * 100 + "x", "<s> <0x41> </s>", "\x00 a",
             "the" * 50 + "日本語", "a<|endoftext|>b <|endoftext|>", "it's İSTANBUL ΣΑΣ é", "a\x1cb c"]


def test_pieces_equal_the_library(spark):
    model = sentence_pieces.piece_model()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    codec = sentence_pieces.PieceCodec(sentence_pieces.read_model(model))
    for text in ODD_TEXTS + [r[1] or "" for r in documents()]:
        assert codec.encode(text).tolist() == library.encode(text)
        for word in codec.words.findall(text.replace(" ", "▁"))[:50]:
            assert list(codec.split(word)) == codec.split_short(word)
    encoded = sentence_pieces.encode_pieces(frame(spark), model)
    assert encoded.columns == [*frame(spark).columns, "token_ids"]
    back = sentence_pieces.decode_pieces(encoded.drop("text"), model)
    assert sorted(r["text"] for r in back.collect()) == sorted(r[1] or "" for r in documents())


@pytest.mark.parametrize("frequent", [500_000, 5])
def test_token_counts_equal_the_library(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_counts, "FREQUENT", frequent)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    tokenizer.no_truncation()
    rows = documents() + [(200 + i, t, "a", None, 0, "x") for i, t in enumerate(ODD_TEXTS)]
    found = token_counts.count_tokens(frame(spark, rows), file).collect()
    assert sorted((str(r["doc_id"]), r["n_bytes"], r["n_tokens"]) for r in found) == sorted(
        (str(r[0]), len((r[1] or "").encode()),
         len(tokenizer.encode(r[1] or "", add_special_tokens=False))) for r in rows)


def test_network_gradients():
    rng = np.random.default_rng(0)
    shapes = {"fx": (256, 9), "fh": (3, 9), "bx": (256, 9), "bh": (3, 9), "out": (6, 4), "bias": (4,)}
    p = {k: rng.normal(0, 0.5, s) for k, s in shapes.items()}
    x, y = rng.integers(0, 3, (5, 4)), rng.integers(0, 4, 5)
    _, gradients = language_id.loss_and_gradients(p, x, y)
    for name in p:
        at = tuple(rng.integers(0, min(3, n)) for n in p[name].shape)
        losses = []
        for step in (0.01, -0.01):
            q = {k: v.copy() for k, v in p.items()}
            q[name][at] += step
            losses.append(language_id.loss_and_gradients(q, x, y)[0])
        assert abs((losses[0] - losses[1]) / 0.02 - gradients[name][at]) < 1e-3


def test_languages_of_held_out_texts(spark):
    # Two invented languages with their own syllables.
    rng = random.Random(1)
    text = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(20))
    rows = [(i, text(["ka", "to", "mi"] if i % 2 else ["schl", "ung", "er"]), None,
             "x" if i % 2 else "y", 0, "") for i in range(120)]
    model = language_id.train_language_model(frame(spark, rows[:80]), steps=150)
    odd = [(900, None, None, None, 0, ""), (901, "", None, None, 0, ""), (902, "12 !?", None, None, 0, "")]
    found = {r["doc_id"]: r for r in language_id.identify_languages(
        frame(spark, rows[80:] + odd).drop("lang"), model).collect()}
    assert all(found[r[0]]["lang_pred"] == r[3] for r in rows[80:])
    assert all(found[r[0]]["lang_pred"] == "und" and found[r[0]]["score"] == 0 for r in odd)
    assert all(0 <= r["score"] <= 1 for r in found.values())
    foreign = [(910, "Привет, как дела сегодня", None, None, 0, ""),
               (911, "これは日本語の文章です", None, None, 0, "")]
    named = language_id.identify_languages(frame(spark, foreign).drop("lang"), model).collect()
    assert {r["lang_pred"] for r in named} <= {"x", "y"}
    kept = language_id.keep_identified(frame(spark, rows[80:] + odd + foreign), model)
    assert kept.columns == frame(spark).columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [r[0] for r in rows[80:]]
    nothing = language_id.train_language_model(frame(spark))  # no labels at all
    assert {r["lang_pred"] for r in language_id.identify_languages(frame(spark), nothing).collect()} == {"und"}
    kept = language_id.keep_identified(frame(spark), nothing).collect()
    assert len(kept) == sum(any(c.isalpha() for c in r[1] or "") for r in documents())


def test_training_draws_different_texts(spark, monkeypatch):
    # Made up for the test: nearly all rows of the language are copies of one text.
    rows = [(i, f"text{chr(97 + i)}" if i < 20 else "copied", None, "x", 0, "") for i in range(400)]
    seen = []
    monkeypatch.setattr(language_id, "train_network", lambda words, *_, **__: seen.append(words))
    for limit in (10, 30):
        language_id.train_language_model(frame(spark, rows), docs_per_language=limit)
        own = [w for w in seen[-1] if w.isascii()]
        assert len(own) == len(set(own)) == min(limit, 21)


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = [rng.normal(size=8).round(3).tolist() for _ in range(300)]
    vectors += [vectors[0]] * 30 + [None, [0.0] * 8, [float("nan")] * 8, [None] + [1.0] * 7, [1.0, 2.0]]
    schema = "vec_id long, embedding array<double>"
    data = spark.createDataFrame(list(enumerate(vectors)), schema)
    found = nearest_vectors(data, data.where("vec_id % 20 = 0"), k=20).collect()
    x, hits, wanted = np.array(vectors[:330]), 0, 0
    for q in range(0, 330, 20):
        scores = (x * x[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(330), -scores)) if i != q][:20]
        mine = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, 21))
        assert all(r["score"] == scores[r["vec_id"]] for r in mine)
        hits += len({r["vec_id"] for r in mine} & set(best))
        wanted += 20
    assert hits >= 0.9 * wanted
    few = spark.createDataFrame(list(enumerate(vectors[:3])), schema)
    assert nearest_vectors(few, few, k=20).count() == 6
    assert nearest_vectors(few.limit(0), few, k=20).count() == 0


def test_empty_tables(spark):
    none, model = frame(spark, []), sentence_pieces.piece_model()
    assert sentence_pieces.encode_pieces(none, model).count() == 0
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert token_counts.count_tokens(none, file).count() == 0
    assert language_id.train_language_model(none).languages == []


def test_document_languages(spark, data_root):
    """Every text with a letter gets a learned language, in whatever script it is."""
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
    learned = {r["lang"] for r in docs.select("lang").distinct().collect()} - {None}
    for row in language_id.document_languages(spark, f"{data_root}/odd").collect():
        letters = any(c.isalpha() for c in texts[row["doc_id"]] or "")
        assert row["lang_pred"] in (learned if letters else {"und"})
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)


def test_document_token_counts(spark, data_root):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.no_truncation()
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text").collect()
    expected = []
    for doc_id, text in docs:
        n = len(tokenizer.encode(text or "", add_special_tokens=False))
        expected.append((doc_id, len((text or "").encode()), n, n > 2048))
    counts = token_counts.document_token_counts(spark, f"{data_root}/odd")
    assert sorted(map(tuple, counts.collect())) == sorted(expected)
