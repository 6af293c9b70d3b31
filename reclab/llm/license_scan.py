"""Licence notices: ordered signature rules behind a keyword filter."""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reclab.llm.common import ascii_words
from reclab.llm.license_rules import RULES
from reclab.sources.tables import read_table

#: Phrases whose every place is counted, whatever stands around them.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Longest match in words; a rule sees no further.
SPAN = 24


def read_rules(text: str) -> list[tuple[str, str]]:
    """``(label, expression)`` of each line, in order of priority."""
    rules = [tuple(line.split(None, 1)) for line in text.strip().splitlines()]
    for label, expression in rules:
        if not re.match(r"([^\W_]+|©)( |$|\()", expression):
            raise ValueError(f"a rule must begin with a plain word: {label} {expression}")
    return rules


def _by_keyword(rules: list[tuple[str, str]]) -> dict[str, list[dict]]:
    found: dict[str, list[dict]] = {}
    for label, expression in rules:
        keyword = re.match(r"[^ (]+", expression).group()
        found.setdefault(keyword, []).append(
            {"label": label, "pattern": f"^(?:{expression})(?= |$)"})
    return found


def scan_licenses(docs: DataFrame, text_col: str = "text", rules: str = RULES,
                  phrases: dict[str, str] | None = None) -> DataFrame:
    """Add the licence notices of each text to ``docs``, row by row and without a shuffle.

    Texts are lower-cased (A-Z only) and read as words of letters, digits and non-ASCII
    characters. The columns added:

    * ``n_words``;
    * ``places``: every place where a phrase of ``phrases`` stands, as (start, label), start
      counted in words from 0;
    * ``notices``: what the rules find, as (start, end, label) in order. A rule is tried where its
      first word stands. The longest match at a place counts, then the rule that is listed first;
      a match that lies within another one is dropped;
    * ``covered``: words within notices.

    Null and empty texts have no word and no notice. A text of any length is read whole, within
    one row. Columns that already bear the added names are replaced; repeated rows and empty
    tables need no care.
    """
    phrases = PHRASES if phrases is None else phrases
    keyed = _by_keyword(read_rules(rules))
    starts = sorted({*keyed, *(phrase.split()[0] for phrase in phrases)})
    known = F.from_json(F.lit(json.dumps(keyed)),
                        "map<string, array<struct<label: string, pattern: string>>>")
    words, at = F.col("_words"), F.col("_at")

    def best(ahead: Column, keyword: Column) -> Column:
        """The first of the longest matches, as (-words, rule, label)."""
        def tried(rule: Column, place: Column) -> Column:
            match = F.call_function("regexp_extract", ahead, rule["pattern"], F.lit(0))
            spaces = F.length(match) - F.length(F.replace(match, F.lit(" "), F.lit("")))
            return F.when(match != "", F.struct((-1 - spaces).alias("n"), place.alias("rule"),
                                                rule["label"].alias("label")))
        return F.array_min(F.transform(F.element_at(known, keyword), tried))

    def stands(phrase: str, label: str) -> Column:
        wanted = phrase.split()
        here = F.filter(at, lambda i: F.slice(words, i + 1, len(wanted))
                        == F.array(*map(F.lit, wanted)))
        return F.transform(here, lambda i: F.struct(i.alias("start"), F.lit(label).alias("label")))

    ahead = F.transform(at, lambda i: F.struct(
        i.alias("start"), F.element_at(words, i + 1).alias("keyword"),
        F.array_join(F.slice(words, i + 1, SPAN), " ").alias("ahead")))
    matched = F.transform(ahead, lambda x: F.struct(
        x["start"].alias("start"), best(x["ahead"], x["keyword"]).alias("best")))
    found = F.transform(F.filter(matched, lambda x: x["best"].isNotNull()), lambda x: F.struct(
        x["start"].alias("start"), (x["start"] - x["best"]["n"]).alias("end"),
        x["best"]["label"].alias("label")))
    # Each place has one match of SPAN words at most, so only the SPAN matches before can hold it.
    apart = F.filter("_found", lambda x, k: ~F.exists(
        F.slice("_found", F.greatest(k - SPAN, F.lit(0)) + 1, F.least(k, F.lit(SPAN))),
        lambda earlier: earlier["end"] >= x["end"]))
    # Ends rise from one notice to the next, so an overlap is counted with the first of the two.
    own = F.transform("notices", lambda x, k: x["end"] - F.greatest(
        x["start"], F.when(k > 0, F.get("notices", k - 1)["end"]).otherwise(0)))
    return (docs.withColumn("_words", ascii_words(text_col))
            .withColumn("_at", F.filter(
                F.transform(words, lambda w, i: F.when(w.isin(starts), i)), lambda i: i.isNotNull()))
            .withColumns({"n_words": F.size(words).cast("long"), "_found": found,
                          "places": F.array_sort(F.concat(*[stands(*x) for x in phrases.items()]))})
            .withColumn("notices", apart)
            .withColumn("covered", F.aggregate(own, F.lit(0), lambda total, n: total + n))
            .drop("_words", "_at", "_found"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of every document; the score is the share of its words within them."""
    docs = scan_licenses(read_table(spark, data_dir, "documents", "doc_id", "text"))
    starts = F.transform("places", lambda x: x["start"])
    base = F.transform("places", lambda x: x["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return docs.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"), joined(base).alias("base_labels"),
        joined(F.concat(base, F.transform("notices", lambda x: x["label"]))).alias("labels"),
        F.when(F.col("n_words") > 0, F.col("covered") / F.col("n_words")).otherwise(0.0).alias("score"))
