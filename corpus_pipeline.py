"""A corpus pipeline: from raw documents to token ids in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. ``run`` writes it as Parquet
into the shared checkpoint folder and reads it back as the next stage's ``docs``, so a lost
executor or a failed stage never repeats the stages before. All stages but the last return the
columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reclab.llm.common import written
from reclab.llm.exact_dedup import drop_copies
from reclab.llm.language_id import keep_identified, train_language_model
from reclab.llm.mixing import take_mixture
from reclab.llm.near_duplicates import drop_near_duplicates
from reclab.llm.sentence_pieces import encode_pieces, piece_model
from reclab.sources.tables import read_table


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language; the model learns from the labelled documents."""
    return keep_identified(docs, train_language_model(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_copies(docs)


def distinct_content(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take and repeat documents so that the sources reach their target weights."""
    return take_mixture(docs)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in place of the texts."""
    return encode_pieces(docs, piece_model()).drop("text")


STAGES = [
    ("language", identified),
    ("exact copies", distinct_texts),
    ("near duplicates", distinct_content),
    ("source mixture", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
