"""Small documents that the corpus operator tests build: invented words, copies and odd rows."""

import random

SCHEMA = "doc_id long, text string, source string, lang string, slot int, id string"


def documents(n=60, seed=0):
    """Invented texts with exact and near copies, shared passages, nulls, empty texts, repeated
    rows, repeated ids and columns whose names operators use themselves."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    text = lambda k: " ".join(word() for _ in range(k))
    passage = text(40)
    texts = [text(rng.randint(1, 120)) for _ in range(n)]
    texts += [texts[0], texts[0].upper(), texts[1] + " end", text(30) + " " + passage,
              passage + "\n" + text(30), passage, None, None, "", " ", "!?", "日本語 текст 🎉",
              "a", "x " * 3000, "\t" + texts[2] + "\n"]
    rows = [(i, t, rng.choice(["a", "b", None, "ß"]), None, i, "x") for i, t in enumerate(texts)]
    return rows + [rows[3], rows[3], (5, "another text with a known id", "a", None, 1, "y"),
                   (None, "a text without an id", "b", None, None, None)]


def frame(spark, rows=None):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA)
