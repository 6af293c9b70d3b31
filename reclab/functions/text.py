"""Column expressions for splitting text; all run inside Spark's generated code.

Three splitting rules are used by the text jobs:

* lines: cut at ``\\r\\n``, ``\\n`` or a lone ``\\r``; a trailing line end adds no empty line and
  an empty text has no line;
* words: pieces between single spaces after trailing spaces are removed, so leading and inner
  empty pieces count, tabs stay inside words and an all-space line has no word;
* tokens: lower-cased text split at every single white-space character, leading and inner
  empty tokens kept and trailing ones dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_END = r"\r\n|\n|\r"
WHITESPACE = r"[ \t\n\x0B\f\r]"


def _drop_last_if_empty(parts: Column) -> Column:
    return F.when(F.element_at(parts, -1) == "", F.slice(parts, F.lit(1), F.size(parts) - 1)) \
        .otherwise(parts)


def text_lines(text: Column) -> Column:
    """The lines of a text (null for a null text)."""
    return _drop_last_if_empty(F.split(text, LINE_END, -1))


def line_words(line: Column) -> Column:
    """Words of one line split at single spaces, after removing trailing spaces."""
    trimmed = F.regexp_replace(line, r" +\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1))


def lower_tokens(text: Column) -> Column:
    """Lower-cased tokens split at each single white-space character."""
    trimmed = F.regexp_replace(F.lower(text), WHITESPACE + r"+\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, WHITESPACE, -1))


def whitespace_runs_tokens(text: Column) -> Column:
    """Maximal runs of non-white-space characters, as stored."""
    return F.regexp_extract_all(text, F.lit(r"[^ \t\n\x0B\f\r]+"), 0)


def space_tokens(text: Column) -> Column:
    """Text split at single spaces with empty tokens dropped, case kept."""
    return F.filter(F.split(text, " ", -1), lambda t: t != "")
