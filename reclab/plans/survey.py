"""Survey jobs: SQL recoding, profiling, category indexes, feature vectors and logistic
regression classifiers for the binary "affairs" label."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (MinMaxScaler, OneHotEncoder, StringIndexer, VectorAssembler,
                                VectorIndexer)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reclab.operators import metrics
from reclab.operators.ranking import top_k_per_key
from reclab.operators.splits import fold_column, keyed_split
from reclab.plans.reports import write_report
from reclab.session import new_output_dir
from reclab.sources import tables

SEED = 12345
NUMERIC = ["affairs", "age", "yearsmarried", "religiousness", "education", "occupation", "rating"]
SCALED = ["age", "yearsmarried", "education", "rating"]
CATEGORIES = ["gender", "religiousness", "children", "occupation"]
INDEXED = ["age", "yearsmarried", "religiousness", "education", "occupation", "rating"]
MAX_CATEGORIES = 20

# Recoding of the answers to numbers, as the survey's SQL states it.
RECODE_SQL = """
SELECT respondent_id,
       CASE WHEN affairs > 0 THEN 1 ELSE 0 END AS label,
       CASE WHEN gender = 'female' THEN 0 ELSE 1 END AS gender,
       age, yearsmarried,
       CASE WHEN children = 'yes' THEN 1 ELSE 0 END AS children,
       religiousness, education, occupation, rating
FROM {survey}"""


def _survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "survey")


def recode(survey: DataFrame) -> DataFrame:
    """The survey recoded to numbers with SQL ``CASE WHEN``."""
    return survey.sparkSession.sql(RECODE_SQL, survey=survey)


def recode_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label 1 when affairs > 0; gender 0 only for 'female'; children 1 only for 'yes'."""
    return recode(_survey(spark, data_dir))


def describe_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each numeric column, from one
    pass over the table unpivoted to ``(column_name, value)``."""
    long = _survey(spark, data_dir).select(*NUMERIC).unpivot(
        [], NUMERIC, "column_name", "value")
    return long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"),
        F.max("value").alias("max"))


def survey_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index of each category value by falling frequency (ties by value text) per column."""
    survey = _survey(spark, data_dir)
    long = survey.select(*[F.col(c).cast("string").alias(c) for c in CATEGORIES]).unpivot(
        [], CATEGORIES, "column_name", "value").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k_per_key(counts, "column_name", [F.col("n").desc(), F.col("value").asc()],
                           None, "idx")
    return ranked.select("column_name", "value", "n", (F.col("idx") - 1).cast("int").alias("idx"))


def survey_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category codes of features with at most 20 distinct values: the position of each value
    in ascending order. Continuous features have no rows."""
    long = _survey(spark, data_dir).select(*INDEXED).unpivot(
        [], INDEXED, "feature", "value").where(F.col("value").isNotNull())
    values = long.distinct()
    # Counted first, so that no task sorts the values of a continuous feature.
    few = values.groupBy("feature").count().where(F.col("count") <= MAX_CATEGORIES)
    ranked = values.join(F.broadcast(few), "feature", "left_semi").withColumn(
        "code", F.row_number().over(Window.partitionBy("feature").orderBy("value")) - 1)
    return ranked.select("feature", "value", F.col("code").cast("int"))


def split_survey_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible random 80/20 split of respondents with seed 12345."""
    return keyed_split(_survey(spark, data_dir).select("respondent_id"), "respondent_id",
                       [0.8, 0.2], ["train", "test"], SEED)


def survey_json_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None
                     ) -> DataFrame:
    """Every survey row as one JSON object per line (null fields left out), written to a new
    folder."""
    survey = _survey(spark, data_dir)
    lines = survey.select("respondent_id", F.to_json(F.struct(*survey.columns)).alias("line"))
    out = out_dir or new_output_dir(spark, "survey_json_rows")
    lines.select(F.col("line").alias("value")).write.text(out)
    return lines


def encoded_survey(survey: DataFrame) -> DataFrame:
    """Respondents with gender and children known: ``label`` and ``features`` (four min-max
    scaled numbers, then one-hot blocks of gender, religiousness, children and occupation by
    falling frequency, no slot dropped). The encoders are fitted on these rows."""
    kept = (survey.where(F.col("gender").isNotNull() & F.col("children").isNotNull())
            .withColumn("label", (F.col("affairs") > 0).cast("int")))
    idx = [f"{c}_idx" for c in CATEGORIES]
    hot = [f"{c}_hot" for c in CATEGORIES]
    stages = [
        StringIndexer(inputCols=CATEGORIES, outputCols=idx, stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=idx, outputCols=hot, dropLast=False),
        VectorAssembler(inputCols=SCALED, outputCol="_raw"),
        MinMaxScaler(inputCol="_raw", outputCol="_scaled"),
        VectorAssembler(inputCols=["_scaled", *hot], outputCol="features"),
    ]
    return Pipeline(stages=stages).fit(kept).transform(kept).select(
        "respondent_id", "label", "features")


def survey_tabular_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each respondent's label and feature vector as ``array<double>``."""
    encoded = encoded_survey(_survey(spark, data_dir))
    return encoded.select("respondent_id", "label",
                          vector_to_array("features").alias("features"))


def _fit_affairs_model(spark: SparkSession, data_dir: str):
    encoded = keyed_split(encoded_survey(_survey(spark, data_dir)), "respondent_id",
                          [0.8, 0.2], ["train", "test"], SEED).cache()
    train = encoded.where(F.col("split") == "train")
    test = encoded.where(F.col("split") == "test")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0001,
                               elasticNetParam=0.0, maxIter=100).fit(train)
    return encoded, train, test, model


def survey_affairs_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None
                              ) -> DataFrame:
    """Recode, encode and scale the survey, fit logistic regression (L2 0.0001, 100
    iterations) on a seeded 80% and score the other 20%; reports counts, feature dimension,
    coefficients, accuracy and ROC AUC, and writes the encoded rows as JSON lines."""
    encoded, train, test, model = _fit_affairs_model(spark, data_dir)
    scored = model.transform(test).select(
        "respondent_id", "label", metrics.probability_of_one().alias("probability"),
        "prediction")
    out = out_dir or new_output_dir(spark, "survey_affairs_classifier")
    scored.write.parquet(f"{out}/predictions")
    written = spark.read.parquet(f"{out}/predictions")
    acc = metrics.accuracy_error(written).first()
    auc = metrics.roc_auc(written, "probability").first()
    write_report(spark, f"{out}/report", {
        "train": train.count(), "test": test.count(), "dimension": model.numFeatures,
        "coefficients": model.coefficients.toArray().tolist(), "intercept": model.intercept,
        "accuracy": acc["accuracy"], "auc": auc["auc"]})
    (encoded.select("respondent_id", "label", vector_to_array("features").alias("features"))
     .write.json(f"{out}/encoded_json"))
    encoded.unpersist()
    return written


def survey_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients, intercept and loss per iteration of the survey logistic regression."""
    encoded, _, _, model = _fit_affairs_model(spark, data_dir)
    rows = ([("coefficient", i, float(v)) for i, v in enumerate(model.coefficients.toArray())]
            + [("intercept", 0, float(model.intercept))]
            + [("loss", i, float(v)) for i, v in enumerate(model.summary.objectiveHistory)])
    encoded.unpersist()
    return spark.createDataFrame(rows, "kind string, position int, value double")


def survey_cv_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None
                         ) -> DataFrame:
    """Choose logistic regression settings by 3-fold cross-validation (mean ROC AUC of
    probabilities) on a seeded 80%, then score the held-out 20%. Indexers are fitted on
    training rows only, inside the cross-validated pipeline."""
    survey = (_survey(spark, data_dir)
              .where(F.col("gender").isNotNull() & F.col("children").isNotNull())
              .withColumn("label", (F.col("affairs") > 0).cast("int")))
    split = keyed_split(survey, "respondent_id", [0.8, 0.2], ["train", "test"], SEED)
    train = fold_column(split.where(F.col("split") == "train"), "respondent_id", 3, SEED).cache()
    test = split.where(F.col("split") == "test")
    lr = LogisticRegression(featuresCol="indexed", labelCol="label", maxIter=50)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=["gender", "children"], outputCols=["gender_idx", "children_idx"],
                      stringOrderType="frequencyDesc", handleInvalid="keep"),
        VectorAssembler(inputCols=["gender_idx", "age", "yearsmarried", "children_idx",
                                   "religiousness", "education", "occupation", "rating"],
                        outputCol="raw"),
        VectorIndexer(inputCol="raw", outputCol="indexed", maxCategories=MAX_CATEGORIES,
                      handleInvalid="keep"),
        lr])
    grid = (ParamGridBuilder().addGrid(lr.elasticNetParam, [0.0, 1.0])
            .addGrid(lr.regParam, [0.01, 0.1, 0.5]).build())
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="probability",
                                              metricName="areaUnderROC")
    cv_model = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator,
                              foldCol="fold", parallelism=4).fit(train)
    scored = cv_model.bestModel.transform(test).select(
        "respondent_id", "label", metrics.probability_of_one().alias("probability"),
        "prediction")
    out = out_dir or new_output_dir(spark, "survey_cv_classifier")
    scored.write.parquet(f"{out}/predictions")
    written = spark.read.parquet(f"{out}/predictions")
    best_lr = cv_model.bestModel.stages[-1]
    write_report(spark, f"{out}/report", {
        "grid": [{"elasticNet": p[lr.elasticNetParam], "reg": p[lr.regParam], "mean_auc": m}
                 for p, m in zip(grid, cv_model.avgMetrics)],
        "chosen": {"elasticNet": best_lr.getElasticNetParam(), "reg": best_lr.getRegParam()},
        "held_out_auc": metrics.roc_auc(written, "probability").first()["auc"]})
    train.unpersist()
    return written


def survey_baseline_auc(spark: SparkSession, data_dir: str, out_dir: str | None = None
                        ) -> DataFrame:
    """Survey recoded by SQL, unscaled features, default logistic regression on a seeded 70%,
    ROC AUC and accuracy on the other 30%."""
    recoded = recode(_survey(spark, data_dir))
    features = ["gender", "age", "yearsmarried", "children", "religiousness", "education",
                "occupation", "rating"]
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(recoded)
    split = keyed_split(assembled, "respondent_id", [0.7, 0.3], ["train", "test"], SEED).cache()
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    model = LogisticRegression(featuresCol="features", labelCol="label").fit(train)
    scored = model.transform(test).select(
        "respondent_id", "label", metrics.probability_of_one().alias("probability"),
        "prediction")
    out = out_dir or new_output_dir(spark, "survey_baseline_auc")
    scored.write.parquet(f"{out}/predictions")
    written = spark.read.parquet(f"{out}/predictions")
    write_report(spark, f"{out}/report", {
        "train": train.count(), "test": test.count(),
        "auc": metrics.roc_auc(written, "probability").first()["auc"],
        "accuracy": metrics.accuracy_error(written).first()["accuracy"]})
    split.unpersist()
    return written


# --- SQL statements of the same results ---------------------------------------------------

RECODE_SURVEY_SQL = RECODE_SQL.format(survey="survey")

DESCRIBE_SURVEY_SQL = """
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min, max(value) AS max
FROM (UNPIVOT (SELECT affairs, age, yearsmarried, religiousness, education, occupation, rating
               FROM survey)
      ON COLUMNS(*) INTO NAME column_name VALUE value)
GROUP BY column_name"""

SURVEY_CATEGORY_INDEX_SQL = """
WITH l AS (SELECT 'gender' AS column_name, gender AS value FROM survey
           UNION ALL SELECT 'religiousness', CAST(religiousness AS VARCHAR) FROM survey
           UNION ALL SELECT 'children', children FROM survey
           UNION ALL SELECT 'occupation', CAST(occupation AS VARCHAR) FROM survey),
  c AS (SELECT column_name, value, count(*) AS n FROM l WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value, n,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) - 1 AS INTEGER)
       AS idx
FROM c"""

SURVEY_VECTOR_INDEX_SQL = """
WITH l AS (SELECT DISTINCT * FROM (UNPIVOT (SELECT age, yearsmarried, religiousness, education,
                                                   occupation, rating FROM survey)
                                   ON COLUMNS(*) INTO NAME feature VALUE value)
           WHERE value IS NOT NULL),
  k AS (SELECT feature FROM l GROUP BY feature HAVING count(*) <= 20)
SELECT feature, value,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS INTEGER) AS code
FROM l WHERE feature IN (SELECT feature FROM k)"""
