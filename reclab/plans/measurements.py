"""Jobs over the four-feature measurement samples: validation, fixed rules and their metrics,
vector similarities, and fitted models (decision tree, k-means, logistic regression)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reclab.operators import metrics
from reclab.operators import vectors as vec
from reclab.operators.splits import fold_column, keyed_split
from reclab.plans.reports import write_report
from reclab.session import new_output_dir
from reclab.sources import tables

LENGTH = 4
# The four fixed centres of the nearest-centre assignment.
GIVEN_CENTRES = [[5.0, 3.0, 1.0, 0.0], [6.0, 3.0, 4.0, 1.0], [7.0, 3.0, 6.0, 2.0],
                 [4.0, 4.0, 3.0, 3.0]]
# Class rule on the third feature: below 2.5, below 4.9, otherwise.
RULE_CLASSES = [(2.5, "amber"), (4.9, "cobalt")]
RULE_OTHERWISE = "viridian"
SEED = 12345


def _all(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "measurements", "sample_id", "features",
                             "class_name", "label")


def _complete(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _all(spark, data_dir)
    return df.where(vec.complete_vector(F.col("features"), LENGTH))


def validation_reasons(df: DataFrame) -> DataFrame:
    """``ok`` and the first failing check for every sample."""
    f = F.col("features")
    reason = (F.when(f.isNull(), F.lit("features null"))
              .when(F.size(f) != LENGTH, F.lit("wrong length"))
              .when(F.exists(f, lambda x: x.isNull()), F.lit("null value"))
              .when(F.col("class_name").isNull(), F.lit("class null")))
    return df.withColumn("reason", reason).withColumn("ok", F.col("reason").isNull())


def validate_measurements(spark: SparkSession, data_dir: str, out_dir: str | None = None
                          ) -> DataFrame:
    """Usable and quarantined samples with the reason of each rejection; both sides are
    written to separate outputs."""
    checked = validation_reasons(_all(spark, data_dir))
    out = out_dir or new_output_dir(spark, "validate_measurements")
    checked.where("ok").drop("ok", "reason").write.parquet(f"{out}/usable")
    checked.where(~F.col("ok")).drop("ok").write.parquet(f"{out}/quarantined")
    return spark.read.parquet(f"{out}/usable").select("sample_id", F.lit(True).alias("ok"),
                                                      F.lit(None).cast("string").alias("reason")) \
        .unionByName(spark.read.parquet(f"{out}/quarantined").select(
            "sample_id", F.lit(False).alias("ok"), "reason"))


def kmeans_assign_given_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete sample's nearest fixed centre and its squared distance."""
    idx, dist = vec.nearest_centre(F.col("features"), GIVEN_CENTRES)
    return _complete(spark, data_dir).select("sample_id", idx.cast("int").alias("cluster"),
                                             dist.alias("distance"))


def _threshold_prediction() -> F.Column:
    return F.when(F.col("features")[2] > 3.0, F.lit(1.0)).otherwise(F.lit(0.0))


def binary_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct predictions of the rule "third value > 3" against the label."""
    scored = _complete(spark, data_dir).withColumn("prediction", _threshold_prediction())
    return metrics.accuracy_error(scored)


def binary_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the third feature value as a score for the binary label."""
    scored = _complete(spark, data_dir).withColumn("score", F.col("features")[2])
    return metrics.roc_auc(scored, "score")


def _rule_class() -> F.Column:
    x = F.col("features")[2]
    rule = None
    for edge, name in RULE_CLASSES:
        rule = F.when(x < edge, F.lit(name)) if rule is None else rule.when(x < edge, F.lit(name))
    return rule.otherwise(F.lit(RULE_OTHERWISE))


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class F1 of a fixed three-way rule and the F1 weighted by true class size."""
    rows = _complete(spark, data_dir).where(F.col("class_name").isNotNull())
    return metrics.weighted_f1(rows.withColumn("predicted", _rule_class()),
                               "class_name", "predicted")


def measurement_class_mean_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine between each sample's features and the mean features of its class."""
    rows = _complete(spark, data_dir).where(F.col("class_name").isNotNull())
    means = vec.elementwise_mean(rows, "class_name", "features", LENGTH)
    return rows.join(means, "class_name").select(
        "sample_id", "class_name", vec.cosine(F.col("features"), F.col("mean")).alias("cosine"))


def measurement_column_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine between every two feature columns over all complete samples."""
    return vec.column_cosines(_complete(spark, data_dir), "features", LENGTH)


def _with_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("fv", array_to_vector("features"))


def measurement_decision_tree(spark: SparkSession, data_dir: str, out_dir: str | None = None
                              ) -> DataFrame:
    """Binary decision tree (Gini, depth 5, 32 bins) trained on samples with
    ``sample_id % 10 < 7`` and tested on the rest; reports the test error and the rules."""
    rows = _with_vector(_complete(spark, data_dir))
    train = rows.where(F.pmod("sample_id", F.lit(10)) < 7)
    test = rows.where(F.pmod("sample_id", F.lit(10)) >= 7)
    model = DecisionTreeClassifier(featuresCol="fv", labelCol="label", impurity="gini",
                                   maxDepth=5, maxBins=32, seed=SEED).fit(train)
    scored = model.transform(test).select("sample_id", "label", "prediction")
    out = out_dir or new_output_dir(spark, "measurement_decision_tree")
    scored.write.parquet(f"{out}/predictions")
    written = spark.read.parquet(f"{out}/predictions")
    error = written.agg(F.avg((F.col("label") != F.col("prediction")).cast("double"))).first()[0]
    write_report(spark, f"{out}/report", {"test_error": error, "rules": model.toDebugString})
    return written


def measurement_kmeans(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       k: int = 4, iterations: int = 20) -> DataFrame:
    """k-means (k = 4, 20 iterations) over the complete samples; reports the centres and the
    within-cluster sum of squared distances, returns each sample's cluster."""
    rows = _with_vector(_complete(spark, data_dir))
    model = KMeans(featuresCol="fv", k=k, maxIter=iterations, seed=SEED).fit(rows)
    assigned = model.transform(rows).select("sample_id", F.col("prediction").cast("int")
                                            .alias("cluster"))
    out = out_dir or new_output_dir(spark, "measurement_kmeans")
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    # The model's own cost was measured before its centres moved for the last time.
    listed = F.array(*[F.array(*map(F.lit, c)) for c in centres])
    squares = F.zip_with("features", listed[F.col("prediction")], lambda x, c: (x - c) * (x - c))
    cost = model.transform(rows).agg(F.sum(F.aggregate(
        squares, F.lit(0.0), lambda total, x: total + x))).first()[0]
    write_report(spark, f"{out}/report", {"centres": centres, "cost": cost or 0.0})
    assigned.write.parquet(f"{out}/clusters")
    return spark.read.parquet(f"{out}/clusters")


def measurement_class_cv(spark: SparkSession, data_dir: str, out_dir: str | None = None
                         ) -> DataFrame:
    """Multinomial logistic regression over the features and the stored class names, tuned by
    3-fold cross-validation on weighted F1 over 70% of the samples, scored on the other 30%."""
    rows = _with_vector(_complete(spark, data_dir).where(F.col("class_name").isNotNull()))
    split = keyed_split(rows, "sample_id", [0.7, 0.3], ["train", "test"], SEED)
    train = fold_column(split.where(F.col("split") == "train"), "sample_id", 3, SEED).cache()
    test = split.where(F.col("split") == "test")
    indexer = StringIndexer(inputCol="class_name", outputCol="y",
                            stringOrderType="frequencyDesc").fit(train)
    lr = LogisticRegression(featuresCol="fv", labelCol="y", family="multinomial", maxIter=50)
    grid = (ParamGridBuilder().addGrid(lr.elasticNetParam, [0.2, 0.8])
            .addGrid(lr.regParam, [0.01, 0.1, 0.5]).build())
    evaluator = MulticlassClassificationEvaluator(labelCol="y", predictionCol="prediction",
                                                  metricName="f1")
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid, evaluator=evaluator,
                        foldCol="fold", parallelism=4)
    cv_model = cv.fit(indexer.transform(train))
    best = cv_model.bestModel
    back = IndexToString(inputCol="prediction", outputCol="predicted_class",
                         labels=indexer.labels)
    scored = back.transform(best.transform(indexer.transform(test)))
    out = out_dir or new_output_dir(spark, "measurement_class_cv")
    result = scored.select("sample_id", "class_name", "predicted_class")
    result.write.parquet(f"{out}/predictions")
    written = spark.read.parquet(f"{out}/predictions")
    held_out = metrics.weighted_f1(written, "class_name", "predicted_class") \
        .where(F.col("class_name") == "*").first()["f1"]
    points = [{"elasticNet": p[lr.elasticNetParam], "reg": p[lr.regParam], "mean_f1": m}
              for p, m in zip(grid, cv_model.avgMetrics)]
    write_report(spark, f"{out}/report", {
        "grid": points,
        "chosen": {"elasticNet": best.getElasticNetParam(), "reg": best.getRegParam()},
        "coefficients": best.coefficientMatrix.toArray().tolist(),
        "intercepts": best.interceptVector.toArray().tolist(),
        "held_out_weighted_f1": held_out})
    train.unpersist()
    return written


def logistic_param_override(spark: SparkSession, data_dir: str, out_dir: str | None = None
                            ) -> DataFrame:
    """Logistic regression fitted with set parameters, then refitted from the same estimator
    with overriding parameters (30 iterations, regularisation 0.1, threshold 0.55 and a renamed
    probability column); test samples (``sample_id % 4 = 0``) are scored by the second model."""
    rows = _with_vector(_complete(spark, data_dir))
    train = rows.where(F.pmod("sample_id", F.lit(4)) != 0)
    test = rows.where(F.pmod("sample_id", F.lit(4)) == 0)
    lr = LogisticRegression(featuresCol="fv", labelCol="label", maxIter=10, regParam=0.01)
    first = lr.fit(train)
    overrides = {lr.maxIter: 30, lr.regParam: 0.1, lr.threshold: 0.55,
                 lr.probabilityCol: "myProbability"}
    second = lr.fit(train, overrides)
    scored = second.transform(test).select(
        "sample_id", "label", vector_to_array("myProbability")[1].alias("myProbability"),
        "prediction")
    out = out_dir or new_output_dir(spark, "logistic_param_override")
    write_report(spark, f"{out}/report", {
        "model_1": {"maxIter": first.getMaxIter(), "regParam": first.getRegParam(),
                    "coefficients": first.coefficients.toArray().tolist(),
                    "intercept": first.intercept},
        "model_2": {"maxIter": second.getMaxIter(), "regParam": second.getRegParam(),
                    "threshold": second.getThreshold(),
                    "probabilityCol": second.getProbabilityCol(),
                    "coefficients": second.coefficients.toArray().tolist(),
                    "intercept": second.intercept}})
    return scored


# --- SQL statements of the same results ---------------------------------------------------

_COMPLETE = """
  m AS (SELECT * FROM measurements WHERE features IS NOT NULL AND len(features) = 4
        AND list_count(features) = 4)"""

VALIDATE_MEASUREMENTS_SQL = """
SELECT sample_id, reason IS NULL AS ok, reason FROM (
  SELECT sample_id, CASE WHEN features IS NULL THEN 'features null'
                         WHEN len(features) <> 4 THEN 'wrong length'
                         WHEN list_count(features) <> 4 THEN 'null value'
                         WHEN class_name IS NULL THEN 'class null' END AS reason
  FROM measurements)"""

KMEANS_ASSIGN_GIVEN_CENTRES_SQL = "WITH" + _COMPLETE + """,
  c AS (SELECT * FROM (VALUES (0, [5.0, 3.0, 1.0, 0.0]), (1, [6.0, 3.0, 4.0, 1.0]),
                              (2, [7.0, 3.0, 6.0, 2.0]), (3, [4.0, 4.0, 3.0, 3.0])) t(i, v)),
  d AS (SELECT sample_id, i, list_sum(list_transform(list_zip(features, v),
                               lambda p: (p[1] - p[2]) * (p[1] - p[2]))) AS d FROM m, c)
SELECT sample_id, CAST(arg_min(i, (d, i)) AS INTEGER) AS cluster, min(d) AS distance
FROM d GROUP BY sample_id"""

BINARY_ACCURACY_SQL = "WITH" + _COMPLETE + """
SELECT count(*) AS n,
       avg(CASE WHEN (CASE WHEN features[3] > 3.0 THEN 1.0 ELSE 0.0 END) = label
                THEN 1.0 ELSE 0.0 END) AS accuracy,
       1 - avg(CASE WHEN (CASE WHEN features[3] > 3.0 THEN 1.0 ELSE 0.0 END) = label
                    THEN 1.0 ELSE 0.0 END) AS error
FROM m"""

BINARY_ROC_AUC_SQL = "WITH" + _COMPLETE + """,
  p AS (SELECT features[3] AS s FROM m WHERE label = 1),
  q AS (SELECT features[3] AS s FROM m WHERE label = 0)
SELECT (SELECT count(*) FROM p) AS positives, (SELECT count(*) FROM q) AS negatives,
       (SELECT sum(CASE WHEN p.s > q.s THEN 1.0 WHEN p.s = q.s THEN 0.5 ELSE 0.0 END)
        FROM p, q) / ((SELECT count(*) FROM p) * (SELECT count(*) FROM q)) AS auc"""

WEIGHTED_F1_SQL = "WITH" + _COMPLETE + """,
  r AS (SELECT class_name, CASE WHEN features[3] < 2.5 THEN 'amber'
                                WHEN features[3] < 4.9 THEN 'cobalt' ELSE 'viridian' END AS pred
        FROM m WHERE class_name IS NOT NULL),
  t AS (SELECT class_name, count(*) AS n, count(*) FILTER (WHERE pred = class_name) AS tp
        FROM r GROUP BY class_name),
  pc AS (SELECT pred, count(*) AS np FROM r GROUP BY pred),
  f AS (SELECT t.class_name, t.n,
               CASE WHEN tp = 0 THEN 0.0
                    ELSE 2 * (tp / np) * (tp / n) / ((tp / np) + (tp / n)) END AS f1
        FROM t LEFT JOIN pc ON pc.pred = t.class_name)
SELECT class_name, n, f1 FROM f
UNION ALL SELECT '*', sum(n), sum(n * f1) / sum(n) FROM f"""

MEASUREMENT_CLASS_MEAN_COSINE_SQL = "WITH" + _COMPLETE + """,
  k AS (SELECT * FROM m WHERE class_name IS NOT NULL),
  mu AS (SELECT class_name, [avg(features[1]), avg(features[2]), avg(features[3]),
                             avg(features[4])] AS mean FROM k GROUP BY class_name)
SELECT sample_id, class_name,
       CASE WHEN list_sum(list_transform(features, lambda x: x * x)) = 0
              OR list_sum(list_transform(mean, lambda x: x * x)) = 0 THEN NULL
            ELSE list_sum(list_transform(list_zip(features, mean), lambda p: p[1] * p[2]))
                 / (sqrt(list_sum(list_transform(features, lambda x: x * x)))
                    * sqrt(list_sum(list_transform(mean, lambda x: x * x)))) END AS cosine
FROM k JOIN mu USING (class_name)"""

MEASUREMENT_COLUMN_SIMILARITIES_SQL = "WITH" + _COMPLETE + """,
  pairs AS (SELECT * FROM (VALUES (0, 1), (0, 2), (0, 3), (1, 2), (1, 3), (2, 3)) t(i, j))
SELECT i AS col_i, j AS col_j,
       CASE WHEN sum(features[i + 1] * features[i + 1]) = 0
              OR sum(features[j + 1] * features[j + 1]) = 0 THEN NULL
            ELSE sum(features[i + 1] * features[j + 1])
                 / (sqrt(sum(features[i + 1] * features[i + 1]))
                    * sqrt(sum(features[j + 1] * features[j + 1]))) END AS sim
FROM m, pairs GROUP BY i, j"""
