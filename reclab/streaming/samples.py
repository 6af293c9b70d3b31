"""Delivered samples scored by a saved classifier as their files stream in."""

from __future__ import annotations

import uuid

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from reclab.operators.vectors import complete_vector
from reclab.session import matching_paths, new_output_dir
from reclab.sources.delivered_lines import parse_sample_lines
from reclab.sources.tables import read_table, table_path
from reclab.streaming.common import append_until_caught_up, read_sink, read_stream
from reclab.streaming.ratings import LINE_SCHEMA

SCORE_SCHEMA = (StructType().add("file_name", StringType()).add("line_no", LongType())
                .add("probability", DoubleType()).add("prediction", DoubleType()))


def saved_classifier(samples: DataFrame, path: str) -> DecisionTreeClassificationModel:
    """The decision tree stored below ``path``. Without one it is first fitted on the complete
    samples with label 0 or 1 and saved, so that a job that is resumed goes on with the same model.
    Each attempt at saving has a folder of its own; one that broke off is passed over."""
    def saved() -> list[str]:
        return sorted(matching_paths(samples.sparkSession, f"{path}/*/data/_SUCCESS"))

    if not saved():
        rows = samples.where(complete_vector(F.col("features"), 4) & F.col("label").isin(0, 1))
        tree = DecisionTreeClassifier(featuresCol="fv", maxDepth=5, maxBins=32, impurity="gini", seed=7)
        fitted = tree.fit(rows.select(array_to_vector("features").alias("fv"),
                                      F.col("label").cast("double").alias("label")))
        fitted.save(f"{path}/{uuid.uuid4().hex}")
    return DecisionTreeClassificationModel.load(saved()[0].removesuffix("/data/_SUCCESS"))


def score_samples(samples: DataFrame, model: DecisionTreeClassificationModel) -> DataFrame:
    """``(file_name, line_no, probability, prediction)`` for every sample, in a table or stream."""
    scored = model.transform(samples.withColumn("fv", array_to_vector("features")))
    one = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    return scored.select("file_name", "line_no", one.alias("probability"),
                         F.when(one > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def score_delivered_samples(spark: SparkSession, source: str, model: DecisionTreeClassificationModel,
                            out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Score the valid sample lines that stream in and quarantine the others with their reason, each
    exactly once; returns all scores so far. A later call with the same ``out_dir`` resumes."""
    valid, bad = parse_sample_lines(read_stream(spark, source, LINE_SCHEMA, files_per_batch))
    append_until_caught_up(score_samples(valid, model), f"{out_dir}/scores",
                           f"{out_dir}/checkpoint_scores")
    append_until_caught_up(bad, f"{out_dir}/quarantine", f"{out_dir}/checkpoint_quarantine")
    return read_sink(spark, f"{out_dir}/scores", SCORE_SCHEMA)


def streaming_sample_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None
                            ) -> DataFrame:
    """A classifier fitted on the measurements, saved, and applied to delivered samples as a stream.

    With the ``out_dir`` of an earlier call the stream resumes, with the model of that call."""
    out = out_dir or new_output_dir(spark, "streaming_sample_scores")
    model = saved_classifier(read_table(spark, data_dir, "measurements", "features", "label"),
                             f"{out}/model")
    return score_delivered_samples(spark, table_path(data_dir, "data_lines"), model, out)
