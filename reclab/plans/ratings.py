"""Rating-table jobs: cleaning, profiling, splitting, ingest of delivered lines and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reclab.functions.udfs import register_title_longer_than
from reclab.operators import ratings as rt
from reclab.operators.effects import fair_scores
from reclab.operators.ranking import ordinal_positions
from reclab.session import new_output_dir
from reclab.sources import tables
from reclab.sources.rating_lines import counts_per_file, parse_rating_lines
from reclab.sources.text_files import read_similarity_text, write_lines, write_table
from reclab.sources.text_formats import rating_lines_text, write_similarity_triples


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current rating per user and item: latest time among non-null ratings, ties to the
    larger rating."""
    return rt.current_ratings(tables.ratings(spark, data_dir))


def filter_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ratings row of users holding 2 to 50 distinct items."""
    return rt.filter_active_users(tables.ratings(spark, data_dir), 2, 50)


def filter_item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ratings row of items rated by 1 to 50 distinct users."""
    return rt.filter_item_support(tables.ratings(spark, data_dir), 1, 50)


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct users and distinct items of the ratings table."""
    return rt.rating_summary(tables.ratings(spark, data_dir))


def approx_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and HyperLogLog estimates of distinct users and items."""
    return rt.approx_rating_summary(tables.ratings(spark, data_dir))


def rating_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings rows per rating value, null included."""
    return rt.value_counts(tables.ratings(spark, data_dir), rt.RATING)


def approx_item_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: number of current ratings and approximate median and 90th percentile."""
    return rt.item_rating_quantiles(current_ratings(spark, data_dir))


def collect_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's sorted set of rated items and its size."""
    return rt.baskets(tables.ratings(spark, data_dir))


def dense_id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based indexes of the distinct user ids and item ids, in ascending id order."""
    ratings = tables.ratings(spark, data_dir)
    parts = []
    for kind, col in (("user", rt.USER), ("item", rt.ITEM)):
        ids = ratings.select(F.col(col).alias("id")).distinct()
        parts.append(ordinal_positions(ids, "id", "idx").select(
            F.lit(kind).alias("kind"), "id", "idx"))
    return parts[0].unionByName(parts[1])


def sparse_rating_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sparse vector per user over the dense index of items with a current rating:
    ``(user_id, size, indices, values)``."""
    current = current_ratings(spark, data_dir)
    items = current.select(rt.ITEM).distinct()
    index = ordinal_positions(items, rt.ITEM, "idx")
    size = index.agg(F.count(F.lit(1)).cast("int").alias("size"))
    entries = current.join(index, rt.ITEM).groupBy(rt.USER).agg(
        F.array_sort(F.collect_list(F.struct(F.col("idx").cast("int").alias("i"),
                                             F.col(rt.RATING).alias("v")))).alias("_e"))
    return entries.crossJoin(F.broadcast(size)).select(
        rt.USER, "size", F.col("_e.i").alias("indices"), F.col("_e.v").alias("values"))


def split_by_modulo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings labelled train, validation or test by the last digit of their time."""
    return rt.split_by_modulo(current_ratings(spark, data_dir))


def training_with_newcomers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train split of current ratings plus the newcomers' positive ratings, copies kept."""
    train = (split_by_modulo(spark, data_dir).where(F.col("split") == "train")
             .select(rt.USER, rt.ITEM, rt.RATING))
    newcomers = tables.read_table(spark, data_dir, "newcomer_ratings", rt.USER, rt.ITEM, rt.RATING)
    return train.unionByName(rt.positive_ratings(newcomers))


def load_newcomer_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newcomers' real ratings (``rating > 0``); fails when none is left."""
    newcomers = tables.read_table(spark, data_dir, "newcomer_ratings", rt.USER, rt.ITEM, rt.RATING)
    return rt.require_rows(rt.positive_ratings(newcomers), "no newcomer rating above 0")


def user_rating_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: first and last rating time, first time of day, whole days between."""
    return rt.user_rating_span(tables.ratings(spark, data_dir))


def ratings_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts of the ratings table against the catalogue."""
    return rt.quality_checks(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))


def _item_mean_errors(current: DataFrame) -> DataFrame:
    split = rt.split_by_modulo(current)
    means = (split.where(F.col("split") == "train").groupBy(rt.ITEM)
             .agg(F.avg(rt.RATING).alias("_pred")))
    test = split.where(F.col("split") == "test")
    return test.join(means, rt.ITEM, "left").withColumn(
        "_sq", F.pow(F.col("_pred") - F.col(rt.RATING), 2))


def rmse_item_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of predicting each rating by its item's mean training rating, over scored rows
    and over all test rows."""
    errors = _item_mean_errors(current_ratings(spark, data_dir))
    agg = errors.agg(F.count("_pred").alias("scored"), F.count(F.lit(1)).alias("total"),
                     F.sum("_sq").alias("_s"))
    return agg.select("scored", "total",
                      F.sqrt(F.try_divide(F.col("_s"), F.col("scored"))).alias("rmse"),
                      F.sqrt(F.try_divide(F.col("_s"), F.col("total"))).alias("rmse_all"))


def baseline_improvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain in percent of the item-mean predictor over the train-plus-validation mean."""
    current = current_ratings(spark, data_dir)
    split = rt.split_by_modulo(current)
    mean = split.where(F.col("split") != "test").agg(F.avg(rt.RATING).alias("_mean"))
    base = (split.where(F.col("split") == "test").crossJoin(F.broadcast(mean))
            .agg(F.sqrt(F.avg(F.pow(F.col("_mean") - F.col(rt.RATING), 2))).alias("base")))
    rmse = rmse_item_mean(spark, data_dir).select("rmse")
    return base.crossJoin(rmse).select(
        "base", "rmse", ((F.col("base") - F.col("rmse")) / F.col("base") * 100).alias("improvement"))


def rating_join_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the inner, left and right joins of ratings to the catalogue on item id.

    The counts come from per-item row counts of both sides joined once, which equals counting
    the three joins without materialising them; ``join_ratings_catalog`` gives the joins."""
    r = tables.ratings(spark, data_dir).groupBy(rt.ITEM).agg(F.count(F.lit(1)).alias("_r"))
    m = tables.movies(spark, data_dir).groupBy(rt.ITEM).agg(F.count(F.lit(1)).alias("_m"))
    per_item = r.join(m, rt.ITEM, "full")
    t = per_item.agg(
        F.coalesce(F.sum(F.col("_r") * F.col("_m")), F.lit(0)).alias("inner"),
        F.coalesce(F.sum(F.when(F.col("_m").isNull(), F.col("_r"))), F.lit(0)).alias("ul"),
        F.coalesce(F.sum(F.when(F.col("_r").isNull(), F.col("_m"))), F.lit(0)).alias("ur"))
    zero = F.lit(0).cast("long")
    kinds = [
        ("inner", F.col("inner"), zero, zero),
        ("left_outer", F.col("inner") + F.col("ul"), F.col("ul"), zero),
        ("right_outer", F.col("inner") + F.col("ur"), zero, F.col("ur")),
    ]
    return t.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), rows.cast("long").alias("rows"),
                 ul.cast("long").alias("unmatched_left"), ur.cast("long").alias("unmatched_right"))
        for k, rows, ul, ur in kinds])).alias("k")).select("k.*")


def join_ratings_catalog(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    """Ratings joined to the catalogue on item id with the given join kind."""
    return tables.ratings(spark, data_dir).join(tables.movies(spark, data_dir), rt.ITEM, how)


def movie_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalogue item's display label ``title[genres]`` and its genre list."""
    movies = tables.movies(spark, data_dir)
    genres = F.col("genres")
    no_list = genres.isNull() | (genres == "(no genres listed)")
    return movies.select(
        rt.ITEM,
        F.concat(F.col("title"), F.lit("["), F.coalesce(genres, F.lit("")), F.lit("]")).alias("label"),
        F.when(no_list, F.array().cast("array<string>"))
        .otherwise(F.split(genres, r"\|", -1)).alias("genre_list"))


def title_length_filter(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Catalogue titles longer than ``n`` code points, selected in SQL through the registered
    user function ``title_longer_than``."""
    name = register_title_longer_than(spark)
    movies = tables.movies(spark, data_dir).select(rt.ITEM, "title")
    return spark.sql(
        f"SELECT item_id, title, char_length(title) AS title_length FROM {{movies}} "
        f"WHERE {name}(title, {{n}})", movies=movies, n=int(n))


def ratings_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every ratings row as a ``(user,item,rating)`` text line, written to a new folder."""
    lines = rating_lines_text(tables.ratings(spark, data_dir))
    out = out_dir or new_output_dir(spark, "ratings_export")
    write_lines(lines, out)
    return spark.read.text(out).select(F.col("value").alias("line"))


def export_similarity_triples(spark: SparkSession, data_dir: str, out_dir: str | None = None
                              ) -> DataFrame:
    """The stored similarity list (non-null scores, copies kept) as tab-separated triples in a
    new folder, checked by reading the folder back with a fixed schema."""
    stored = tables.read_table(spark, data_dir, "stored_similarity", "item_id", "neighbor_id", "sim")
    rows = stored.where(F.col("sim").isNotNull())
    out = out_dir or new_output_dir(spark, "export_similarity_triples")
    write_similarity_triples(rows, out)
    back = read_similarity_text(spark, out)
    if not (back.exceptAll(rows).isEmpty() and rows.exceptAll(back).isEmpty()):
        raise AssertionError("similarity triples do not read back to the stored rows")
    return spark.read.text(out).select(F.col("value").alias("line"))


def load_rating_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid delivered rating lines as typed ratings. Invalid lines go to a quarantine table
    with their reason, and per-file valid and invalid counts are written beside it."""
    lines = tables.read_table(spark, data_dir, "rating_lines", "file_name", "line_no", "value")
    valid, bad = parse_rating_lines(lines)
    out = out_dir or new_output_dir(spark, "load_rating_lines")
    bad.write.parquet(f"{out}/quarantine")
    counts_per_file(lines).write.parquet(f"{out}/counts_per_file")
    return write_table(valid, f"{out}/valid")


def merge_rating_updates(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         base_dir: str | None = None) -> DataFrame:
    """Upsert the valid delivered lines into the ratings table: each user and item keeps its
    current rating over old rows and new lines together.

    The new folder ``out_dir`` gets the merged table under the name that readers of a data folder
    look for, beside the quarantine of invalid lines. Pass it as ``base_dir`` to start the next
    merge from it; without one, the ratings of ``data_dir`` are the old rows. The delivered data
    is never changed."""
    lines = tables.read_table(spark, data_dir, "rating_lines", "file_name", "line_no", "value")
    valid, bad = parse_rating_lines(lines)
    out = out_dir or new_output_dir(spark, "merge_rating_updates")
    bad.write.parquet(f"{out}/quarantine")
    merged = rt.current_ratings(tables.ratings(spark, base_dir or data_dir).unionByName(
        valid.select(rt.USER, rt.ITEM, rt.RATING, rt.TS)))
    return write_table(merged, tables.table_path(out, "ratings"))


def fair_item_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item's score, corrected for how strictly the users who rated it rate in general."""
    return fair_scores(rt.current_ratings(tables.ratings(spark, data_dir)))


# --- SQL statements of the same results ---------------------------------------------------

CURRENT_RATINGS_SQL = """
SELECT user_id, item_id, arg_max(rating, (ts, rating)) AS rating, max(ts) AS ts
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, item_id"""

ACTIVE_USER_ROWS_SQL = """
SELECT user_id, item_id, rating, ts FROM ratings WHERE user_id IN
  (SELECT user_id FROM ratings GROUP BY user_id HAVING count(DISTINCT item_id) BETWEEN 2 AND 50)"""

SUPPORTED_ITEM_ROWS_SQL = """
SELECT user_id, item_id, rating, ts FROM ratings WHERE item_id IN
  (SELECT item_id FROM ratings GROUP BY item_id HAVING count(DISTINCT user_id) BETWEEN 1 AND 50)"""

RATING_SUMMARY_SQL = """
SELECT count(*) AS n, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items
FROM ratings"""

RATING_VALUE_COUNTS_SQL = "SELECT rating, count(*) AS n FROM ratings GROUP BY rating"

BASKETS_SQL = """
SELECT user_id, list_sort(list(DISTINCT item_id)) AS items,
       CAST(count(DISTINCT item_id) AS INTEGER) AS n_items
FROM ratings GROUP BY user_id"""

DENSE_ID_INDEX_SQL = """
SELECT 'user' AS kind, user_id AS id, row_number() OVER (ORDER BY user_id) - 1 AS idx
FROM (SELECT DISTINCT user_id FROM ratings)
UNION ALL
SELECT 'item', item_id, row_number() OVER (ORDER BY item_id) - 1
FROM (SELECT DISTINCT item_id FROM ratings)"""

SPARSE_RATING_VECTORS_SQL = "WITH cur AS (" + CURRENT_RATINGS_SQL + """),
  ix AS (SELECT item_id, CAST(row_number() OVER (ORDER BY item_id) - 1 AS INTEGER) AS idx
         FROM (SELECT DISTINCT item_id FROM cur)),
  sz AS (SELECT CAST(count(*) AS INTEGER) AS size FROM ix)
SELECT user_id, any_value(sz.size) AS size, list(idx ORDER BY idx) AS indices,
       list(rating ORDER BY idx) AS "values"
FROM cur JOIN ix USING (item_id) CROSS JOIN sz GROUP BY user_id"""

SPLIT_BY_MODULO_SQL = "WITH cur AS (" + CURRENT_RATINGS_SQL + """)
SELECT user_id, item_id, rating, ts,
       CASE WHEN ts % 10 <= 5 THEN 'train' WHEN ts % 10 <= 7 THEN 'validation' ELSE 'test' END
       AS split
FROM cur"""

TRAINING_WITH_NEWCOMERS_SQL = "WITH cur AS (" + CURRENT_RATINGS_SQL + """)
SELECT user_id, item_id, rating FROM cur WHERE ts % 10 <= 5
UNION ALL
SELECT user_id, item_id, rating FROM newcomer_ratings WHERE rating > 0"""

NEWCOMER_POSITIVE_RATINGS_SQL = """
SELECT user_id, item_id, rating FROM newcomer_ratings WHERE rating > 0"""

USER_RATING_SPAN_SQL = """
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts,
       strftime(make_timestamp(min(ts) * 1000000), '%H:%M:%S') AS first_time,
       CAST(trunc((max(ts) - min(ts)) / 86400) AS BIGINT) AS span_days
FROM ratings GROUP BY user_id"""

RATINGS_QUALITY_CHECK_SQL = """
WITH g AS (SELECT user_id, item_id, rating, ts, count(*) AS c FROM ratings GROUP BY ALL)
SELECT 'rows' AS check_name, CAST(count(*) AS BIGINT) AS n FROM ratings
UNION ALL SELECT 'null_rating', count(*) FROM ratings WHERE rating IS NULL
UNION ALL SELECT 'orphan_item', count(*) FROM ratings
          WHERE item_id NOT IN (SELECT item_id FROM movies)
UNION ALL SELECT 'copies', CAST(sum(c - 1) AS BIGINT) FROM g
UNION ALL SELECT 'rerated_pairs', count(*) FROM
          (SELECT user_id, item_id FROM g GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'out_of_range', count(*) FROM ratings
          WHERE rating IS NOT NULL AND NOT (rating BETWEEN 0.5 AND 5)"""

_SPLIT_CURRENT = "WITH cur AS (" + CURRENT_RATINGS_SQL + """),
  tr AS (SELECT item_id, avg(rating) AS pred FROM cur WHERE ts % 10 <= 5 GROUP BY item_id),
  te AS (SELECT cur.*, tr.pred FROM cur LEFT JOIN tr USING (item_id) WHERE ts % 10 >= 8),
  e AS (SELECT count(pred) AS scored, count(*) AS total,
               sum((pred - rating) * (pred - rating)) AS s FROM te)"""

RMSE_ITEM_MEAN_SQL = _SPLIT_CURRENT + """
SELECT scored, total, sqrt(s / scored) AS rmse, sqrt(s / total) AS rmse_all FROM e"""

BASELINE_IMPROVEMENT_SQL = _SPLIT_CURRENT + """,
  m AS (SELECT avg(rating) AS mean FROM cur WHERE ts % 10 <= 7),
  b AS (SELECT sqrt(avg((m.mean - rating) * (m.mean - rating))) AS base FROM te, m)
SELECT base, sqrt(s / scored) AS rmse, (base - sqrt(s / scored)) / base * 100 AS improvement
FROM b, e"""

RATING_JOIN_KINDS_SQL = """
SELECT 'inner' AS kind, (SELECT count(*) FROM ratings JOIN movies USING (item_id)) AS rows,
       CAST(0 AS BIGINT) AS unmatched_left, CAST(0 AS BIGINT) AS unmatched_right
UNION ALL
SELECT 'left_outer', (SELECT count(*) FROM ratings LEFT JOIN movies USING (item_id)),
       (SELECT count(*) FROM ratings WHERE item_id NOT IN (SELECT item_id FROM movies)), 0
UNION ALL
SELECT 'right_outer', (SELECT count(*) FROM ratings RIGHT JOIN movies USING (item_id)), 0,
       (SELECT count(*) FROM movies WHERE item_id NOT IN (SELECT item_id FROM ratings))"""

MOVIE_LABELS_SQL = """
SELECT item_id, title || '[' || coalesce(genres, '') || ']' AS label,
       CASE WHEN genres IS NULL OR genres = '(no genres listed)' THEN []::VARCHAR[]
            ELSE string_split(genres, '|') END AS genre_list
FROM movies"""

TITLE_LENGTH_FILTER_SQL = """
SELECT item_id, title, CAST(length(title) AS INTEGER) AS title_length
FROM movies WHERE length(title) > 2"""

RATINGS_EXPORT_SQL = """
SELECT '(' || user_id || ',' || item_id || ',' ||
       coalesce(CAST(rating AS VARCHAR), 'null') || ')' AS line
FROM ratings"""

VALID_RATING_LINES_SQL = """
WITH c AS (SELECT file_name, line_no,
             string_split(regexp_replace(regexp_replace(value, '^\\x{FEFF}', ''), '\\r$', ''),
                          '::') AS f
           FROM rating_lines)
SELECT file_name, line_no, TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS item_id,
       TRY_CAST(f[3] AS DOUBLE) AS rating, TRY_CAST(f[4] AS BIGINT) AS ts
FROM c
WHERE len(f) >= 4 AND regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[2], '[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[3], '[0-9]+(\\.[0-9]+)?')
  AND TRY_CAST(f[3] AS DOUBLE) BETWEEN 0.5 AND 5.0
  AND regexp_full_match(f[4], '[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL"""

MERGED_RATINGS_SQL = "WITH v AS (" + VALID_RATING_LINES_SQL + """),
  allrows AS (SELECT user_id, item_id, rating, ts FROM ratings
              UNION ALL SELECT user_id, item_id, rating, ts FROM v)
SELECT user_id, item_id, arg_max(rating, (ts, rating)) AS rating, max(ts) AS ts
FROM allrows WHERE rating IS NOT NULL GROUP BY user_id, item_id"""
