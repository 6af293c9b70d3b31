"""Text jobs over the review corpus: statistics, counts, frequent lines and tokens."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reclab.functions.text import (line_words, lower_tokens, space_tokens, text_lines,
                                   whitespace_runs_tokens)
from reclab.operators.metrics import probability_of_one
from reclab.operators.ranking import global_top_k, top_k_per_key
from reclab.operators.splits import fold_column
from reclab.operators.word_vectors import mean_vectors, word_vectors
from reclab.plans.reports import write_report
from reclab.session import new_output_dir
from reclab.sources import tables
from reclab.sources.text_files import write_table


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "reviews", "review_id", "text").where(
        F.col("text").isNotNull())


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reviews(spark, data_dir).select(F.explode(text_lines(F.col("text"))).alias("line"))


def review_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line, word and character totals of the corpus and lines holding 'h' and 'j'."""
    lines = _lines(spark, data_dir)
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.size(line_words(F.col("line")))), F.lit(0)).cast("long").alias("words"),
        F.coalesce(F.sum(F.length("line")), F.lit(0)).cast("long").alias("chars"),
        F.count(F.when(F.col("line").contains("h"), 1)).alias("lines_with_h"),
        F.count(F.when(F.col("line").contains("j"), 1)).alias("lines_with_j"))


def review_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word, lines split at single spaces, case-sensitive."""
    words = _lines(spark, data_dir).select(F.explode(line_words(F.col("line"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def review_top_lines(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The most frequent whole lines after lower-casing, ties by line text."""
    counts = (_lines(spark, data_dir).select(F.lower("line").alias("line"))
              .groupBy("line").agg(F.count(F.lit(1)).alias("n")))
    return global_top_k(counts, [F.col("n").desc(), F.col("line").asc()], k).select(
        "rank", "line", "n")


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review lower-cased and split at every white-space character."""
    return _reviews(spark, data_dir).select(
        "review_id", lower_tokens(F.col("text")).alias("tokens")).withColumn(
        "n_tokens", F.size("tokens"))


def review_token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each maximal non-white-space run, sorted by token."""
    tokens = _reviews(spark, data_dir).select(
        F.explode(whitespace_runs_tokens(F.col("text"))).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n")).orderBy("token")


def review_hashed_term_counts(spark: SparkSession, data_dir: str, slots: int = 1000
                              ) -> DataFrame:
    """Hashed term counts of the lowered tokens: MurmurHash3 (seed 42) of each token's UTF-8
    bytes, taken modulo ``slots``; ``indices`` ascending and their ``counts``."""
    tokens = tokenize_reviews(spark, data_dir)
    hashed = HashingTF(numFeatures=slots, inputCol="tokens", outputCol="_tf").transform(tokens)
    # The vector's own entries: no array of all slots is made for a review.
    entries = F.unwrap_udt("_tf")
    return hashed.select("review_id", entries["indices"].alias("indices"),
                         entries["values"].alias("counts"))


def item_keywords(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that set each item's reviews apart: ``(item_id, rank, word, occurrences,
    score)``.

    Words are runs of letters in the lower-cased texts. A word's score is its number of
    occurrences in the item's reviews, weighted down by the share of items that use it; ties go to
    the smaller word. Items without a word have no rows."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)
    counts = (reviews.select("item_id", F.explode(words).alias("word"))
              .groupBy("item_id", "word").agg(F.count("*").alias("occurrences")))
    spread = counts.groupBy("word").agg(F.count("*").alias("items"))
    # One row: the number of items with a word.
    total = counts.agg(F.count_distinct("item_id").alias("all_items"))
    score = F.col("occurrences") * F.log((F.col("all_items") + 1) / (F.col("items") + 1))
    scored = (counts.join(spread, "word").join(F.broadcast(total))
              .select("item_id", "word", "occurrences", F.bround(score, 8).alias("score")))
    return top_k_per_key(scored, "item_id", [F.desc("score"), F.col("word")], k).select(
        "item_id", "rank", "word", "occurrences", "score")


def item_review_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that set each item's reviews apart from those of other items."""
    return item_keywords(tables.read_table(spark, data_dir, "reviews", "item_id", "text"))


# --- SQL statements of the same results ---------------------------------------------------

_REVIEW_LINES = """
  t AS (SELECT review_id, regexp_split_to_array(text, '\\r\\n|\\n|\\r') AS parts
        FROM reviews WHERE text IS NOT NULL),
  l AS (SELECT unnest(CASE WHEN parts[len(parts)] = '' THEN parts[1:len(parts) - 1]
                           ELSE parts END) AS line FROM t)"""

_WORDS = """
  w AS (SELECT CASE WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(line, ' '), ' ') END AS words, line FROM l)"""

REVIEW_TEXT_STATS_SQL = "WITH" + _REVIEW_LINES + "," + _WORDS + """
SELECT count(*) AS lines, CAST(coalesce(sum(len(words)), 0) AS BIGINT) AS words,
       CAST(coalesce(sum(length(line)), 0) AS BIGINT) AS chars,
       count(*) FILTER (WHERE contains(line, 'h')) AS lines_with_h,
       count(*) FILTER (WHERE contains(line, 'j')) AS lines_with_j
FROM w"""

REVIEW_WORD_COUNT_SQL = "WITH" + _REVIEW_LINES + "," + _WORDS + """
SELECT word, count(*) AS n FROM (SELECT unnest(words) AS word FROM w) GROUP BY word"""

REVIEW_TOP_LINES_SQL = "WITH" + _REVIEW_LINES + """,
  c AS (SELECT lower(line) AS line, count(*) AS n FROM l GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, line) AS INTEGER) AS rank, line, n
FROM c ORDER BY n DESC, line LIMIT 3"""

TOKENIZE_REVIEWS_SQL = """
WITH t AS (SELECT review_id, regexp_replace(lower(text), '[ \\t\\n\\x0B\\f\\r]+$', '') AS s
           FROM reviews WHERE text IS NOT NULL)
SELECT review_id, tok AS tokens, CAST(len(tok) AS INTEGER) AS n_tokens FROM (
  SELECT review_id, CASE WHEN s = '' THEN []::VARCHAR[]
                         ELSE regexp_split_to_array(s, '[ \\t\\n\\x0B\\f\\r]') END AS tok
  FROM t)"""

REVIEW_TOKEN_COUNT_SQL = """
SELECT token, count(*) AS n FROM (
  SELECT unnest(regexp_extract_all(text, '[^ \\t\\n\\x0B\\f\\r]+')) AS token
  FROM reviews WHERE text IS NOT NULL)
GROUP BY token ORDER BY token"""

ITEM_REVIEW_KEYWORDS_SQL = r"""
WITH w AS (SELECT item_id, unnest(regexp_extract_all(lower(text), '\p{L}+')) AS word FROM reviews),
  c AS (SELECT item_id, word, count(*) AS occurrences FROM w GROUP BY 1, 2),
  d AS (SELECT word, count(*) AS items FROM c GROUP BY 1),
  s AS (SELECT item_id, word, occurrences, round_even(occurrences * ln(
               ((SELECT count(DISTINCT item_id) FROM c) + 1) / (items + 1)), 8) AS score
        FROM c JOIN d USING (word))
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, word) AS INTEGER)
       AS rank, word, occurrences, score
FROM s QUALIFY rank <= 10"""


# --- Models over review text -------------------------------------------------------------

def review_text_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None
                           ) -> DataFrame:
    """Tokenised, hashed review text; logistic regression (10 iterations) tuned by 2-fold
    cross-validation on ROC AUC over feature counts {10, 100, 1000} x regularisation
    {0.1, 0.01}; unlabelled reviews are scored with the chosen model."""
    reviews = tables.read_table(spark, data_dir, "reviews", "review_id", "text", "label").where(
        F.col("text").isNotNull())
    train = fold_column(reviews.where(F.col("label").isNotNull()), "review_id", 2, 12345).cache()
    unlabelled = reviews.where(F.col("label").isNull())
    hashing = HashingTF(inputCol="tokens", outputCol="features")
    lr = LogisticRegression(maxIter=10)
    pipeline = Pipeline(stages=[Tokenizer(inputCol="text", outputCol="tokens"), hashing, lr])
    grid = (ParamGridBuilder().addGrid(hashing.numFeatures, [10, 100, 1000])
            .addGrid(lr.regParam, [0.1, 0.01]).build())
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability",
                                              metricName="areaUnderROC")
    cv_model = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator,
                              numFolds=2, foldCol="fold", parallelism=4).fit(train)
    scored = cv_model.bestModel.transform(unlabelled).select(
        "review_id", probability_of_one().alias("probability"), "prediction")
    out = out_dir or new_output_dir(spark, "review_text_classifier")
    best = cv_model.bestModel.stages
    write_report(spark, f"{out}/report", {
        "grid": [{"numFeatures": p[hashing.numFeatures], "reg": p[lr.regParam], "mean_auc": m}
                 for p, m in zip(grid, cv_model.avgMetrics)],
        "chosen": {"numFeatures": best[1].getNumFeatures(), "reg": best[2].getRegParam()}})
    scored.write.parquet(f"{out}/predictions")
    train.unpersist()
    return spark.read.parquet(f"{out}/predictions")


def review_word_vectors(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        size: int = 3) -> DataFrame:
    """Three-dimensional word vectors learned from all reviews' space-split tokens (every word
    kept); each review gets the mean of its tokens' vectors, repeats counted, zeros when it
    has no token. The learned word table is written beside the result."""
    docs = _reviews(spark, data_dir).select("review_id", space_tokens(F.col("text")).alias("tokens"))
    out = out_dir or new_output_dir(spark, "review_word_vectors")
    words = write_table(word_vectors(docs, size), f"{out}/words")
    return write_table(mean_vectors(docs, words, "review_id", size), f"{out}/documents")
