"""Similarity jobs over ratings and timed plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reclab.operators import ratings as rt
from reclab.operators.approximate import minhash_neighbors, sampled_cosine
from reclab.operators import similarity as sm
from reclab.operators.graph import grouped_nodes
from reclab.operators.ranking import rank_in_ranges, top_k_per_key
from reclab.session import new_output_dir
from reclab.sources import tables
from reclab.sources.text_files import plain_decimal, write_lines, write_table


def item_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users holding 2 to 50 distinct items, counted per item."""
    return sm.item_frequency(tables.ratings(spark, data_dir))


def item_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users holding 2 to 50 distinct items that hold both items of a pair, both directions.
    Rows are sorted in each partition, as files of sorted pairs are much smaller."""
    return sm.item_cooccurrence(tables.ratings(spark, data_dir)).sortWithinPartitions("item_a", "item_b")


def smoothed_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed Jaccard of co-rated item pairs over users holding 2 to 50 distinct items,
    sorted in each partition."""
    return sm.smoothed_jaccard(tables.ratings(spark, data_dir)).sortWithinPartitions("item_a", "item_b")


def jaccard_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Jaccard of item audiences for every pair sharing a user."""
    return sm.jaccard_matrix(tables.ratings(spark, data_dir))


def jaccard_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each item's ten best neighbours by exact Jaccard, zero-score items filling short lists."""
    return sm.jaccard_top_k(tables.ratings(spark, data_dir), k=10).select(
        "item_id", "rank", "neighbor_id", "sim")


def item_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine between current-rating columns of co-rated items."""
    ratings = tables.ratings(spark, data_dir)
    return sm.item_cosine(rt.current_ratings(ratings, by_user=True), ratings)


def directed_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often one item is played no later than another, over users with 2 to 50 events."""
    return sm.directed_cooccurrence(tables.behaviors(spark, data_dir))


def directed_item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-aware item similarity from timed plays, each item's full ranked list."""
    sims = sm.directed_similarity(tables.behaviors(spark, data_dir))
    return rank_in_ranges(sims, ["item_id"], sm.best_first()).select(
        "item_id", "rank", "neighbor_id", "sim")


def symmetrize_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered similarity list linked both ways and re-ranked."""
    stored = tables.read_table(spark, data_dir, "stored_similarity", "item_id", "neighbor_id", "sim")
    return sm.symmetrize_neighbors(stored.where(F.col("sim").isNotNull()))


def seed_jaccard_neighbors(spark: SparkSession, data_dir: str, seeds: list[int] | None = None
                           ) -> DataFrame:
    """For seed items (1 to 12 by default), the two closest items by exact Jaccard of play
    audiences, then linked both ways."""
    plays = tables.behaviors(spark, data_dir).select(rt.USER, rt.ITEM)
    seed_ids = seeds if seeds is not None else list(range(1, 13))
    seed_df = spark.createDataFrame([(int(s),) for s in seed_ids], "item_id long")
    edges = sm.seed_jaccard(plays, seed_df, k=2)
    return sm.symmetrize_neighbors(edges)


def album_related_items(spark: SparkSession, data_dir: str, out_dir: str | None = None
                        ) -> DataFrame:
    """Each album's 20 most related albums from play logs by smoothed co-occurrence, written as
    ``item<TAB>neighbor<TAB>sim`` lines."""
    plays = tables.behaviors(spark, data_dir).select(rt.USER, rt.ITEM)
    sims = sm.smoothed_jaccard(plays).select(
        F.col("item_a").alias("item_id"), F.col("item_b").alias("neighbor_id"), "sim")
    ranked = top_k_per_key(sims, "item_id", sm.best_first(), 20).select(
        "item_id", "rank", "neighbor_id", "sim")
    out = out_dir or new_output_dir(spark, "album_related_items")
    result = write_table(ranked, f"{out}/table")
    write_lines(result.select(F.concat_ws("\t", F.col("item_id").cast("string"),
                                          F.col("neighbor_id").cast("string"),
                                          plain_decimal(F.col("sim"))).alias("line")),
                f"{out}/lines")
    return result


def rating_cosine_top2(spark: SparkSession, data_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Each item's two best neighbours by cosine of current-rating columns.

    Side outputs: the full cosine table of co-rated pairs (both directions) and the exact
    Jaccard of item audiences for all pairs. The Jaccard side output is written in sparse form,
    the positive pairs plus the list of rated items, because the dense form grows with the
    square of the catalogue; every ordered pair of listed items missing from the positive part
    has Jaccard 0."""
    ratings = tables.ratings(spark, data_dir)
    out = out_dir or new_output_dir(spark, "rating_cosine_top2")
    cosine = write_table(sm.item_cosine(rt.current_ratings(ratings, by_user=True), ratings), f"{out}/cosine")
    top2 = top_k_per_key(
        cosine.select(F.col("item_a").alias("item_id"), F.col("item_b").alias("neighbor_id"), "sim"),
        "item_id", sm.best_first(), 2).select("item_id", "rank", "neighbor_id", "sim")
    sm.jaccard_matrix(ratings).write.parquet(f"{out}/jaccard_positive")
    ratings.select(rt.ITEM).distinct().write.parquet(f"{out}/jaccard_items")
    return top2


def newcomer_user_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine between each newcomer's positive ratings and every existing user's current
    ratings, with the number of common items."""
    newcomers = tables.read_table(spark, data_dir, "newcomer_ratings", "user_id", "item_id", "rating")
    probes = (rt.positive_ratings(newcomers).groupBy(rt.USER, rt.ITEM)
              .agg(F.max(rt.RATING).alias(rt.RATING)))
    current = rt.current_ratings(tables.ratings(spark, data_dir)).select(rt.USER, rt.ITEM, rt.RATING)
    return sm.user_cosine(probes, current)


def similar_item_groups(spark: SparkSession, data_dir: str, threshold: float = 0.4) -> DataFrame:
    """Items of the delivered similarity list in groups, joined wherever a chain of similarities
    of ``threshold`` or more connects them. A group is named by its smallest item."""
    stored = tables.read_table(spark, data_dir, "stored_similarity", "item_id", "neighbor_id", "sim")
    items = stored.select(F.explode(F.array("item_id", "neighbor_id")).alias("node")).distinct()
    links = stored.where(F.col("sim") >= threshold).toDF("a", "b", "sim")
    return grouped_nodes(items, links).toDF("item_id", "group_id", "group_size")


def minhash_similar_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each item's ten best neighbours by min-hash estimated Jaccard of rating audiences."""
    return minhash_neighbors(tables.ratings(spark, data_dir).select(rt.USER, rt.ITEM), k=k)


def sampled_item_cosine(spark: SparkSession, data_dir: str, threshold: float = 0.5
                        ) -> DataFrame:
    """Item cosine of current-rating columns estimated from sampled entries, accurate for
    pairs above the threshold."""
    return sampled_cosine(rt.current_ratings(tables.ratings(spark, data_dir)), threshold)


# --- SQL statements of the same results, for checking with any SQL engine -----------------

SIMILAR_ITEM_GROUPS_SQL = """
WITH RECURSIVE links AS (
    SELECT item_id AS a, neighbor_id AS b FROM stored_similarity WHERE sim >= 0.4
    UNION SELECT neighbor_id, item_id FROM stored_similarity WHERE sim >= 0.4),
  reached AS (
    SELECT item_id, item_id AS other FROM stored_similarity
    UNION SELECT neighbor_id, neighbor_id FROM stored_similarity
    UNION SELECT reached.item_id, links.b FROM reached JOIN links ON links.a = reached.other)
SELECT item_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY item_id"""

_ACTIVE_BASKETS = """
  b AS (SELECT DISTINCT user_id, item_id FROM ratings),
  kb AS (SELECT * FROM b WHERE user_id IN
          (SELECT user_id FROM b GROUP BY user_id HAVING count(*) BETWEEN 2 AND 50)),
  f AS (SELECT item_id, count(*) AS n FROM kb GROUP BY item_id),
  c AS (SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS c
        FROM kb x JOIN kb y ON x.user_id = y.user_id AND x.item_id <> y.item_id
        GROUP BY 1, 2)"""

ITEM_FREQUENCY_SQL = "WITH" + _ACTIVE_BASKETS + """
SELECT item_id, n AS users FROM f"""

ITEM_COOCCURRENCE_SQL = "WITH" + _ACTIVE_BASKETS + """
SELECT item_a, item_b, c AS users FROM c"""

SMOOTHED_JACCARD_SQL = "WITH" + _ACTIVE_BASKETS + """
SELECT item_a, item_b, CAST(c AS DOUBLE) / (fa.n + fb.n - c + 100) AS sim
FROM c JOIN f fa ON fa.item_id = c.item_a JOIN f fb ON fb.item_id = c.item_b"""

_AUDIENCES = """
  b AS (SELECT DISTINCT user_id, item_id FROM ratings),
  f AS (SELECT item_id, count(*) AS n FROM b GROUP BY item_id),
  c AS (SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS c
        FROM b x JOIN b y ON x.user_id = y.user_id AND x.item_id <> y.item_id
        GROUP BY 1, 2),
  j AS (SELECT item_a, item_b, CAST(c AS DOUBLE) / (fa.n + fb.n - c) AS sim
        FROM c JOIN f fa ON fa.item_id = c.item_a JOIN f fb ON fb.item_id = c.item_b)"""

JACCARD_MATRIX_SQL = "WITH" + _AUDIENCES + """
SELECT item_a, item_b, sim FROM j"""

JACCARD_TOP_K_SQL = "WITH" + _AUDIENCES + """,
  items AS (SELECT DISTINCT item_id FROM ratings),
  cand AS (
    SELECT a.item_id, n.item_id AS neighbor_id, coalesce(j.sim, 0.0) AS sim
    FROM items a JOIN items n ON a.item_id <> n.item_id
    LEFT JOIN j ON j.item_a = a.item_id AND j.item_b = n.item_id),
  ranked AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY sim DESC, neighbor_id)
             AS rank FROM cand)
SELECT item_id, CAST(rank AS INTEGER) AS rank, neighbor_id, sim FROM ranked WHERE rank <= 10"""

_CURRENT = """
  cur AS (SELECT user_id, item_id,
                 arg_max(rating, (ts, rating)) AS rating, max(ts) AS ts
          FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, item_id)"""

ITEM_COSINE_SQL = "WITH" + _CURRENT + """,
  nrm AS (SELECT item_id, sqrt(sum(rating * rating)) AS norm FROM cur GROUP BY item_id),
  dot AS (SELECT x.item_id AS item_a, y.item_id AS item_b, sum(x.rating * y.rating) AS dot
          FROM cur x JOIN cur y ON x.user_id = y.user_id AND x.item_id <> y.item_id
          GROUP BY 1, 2)
SELECT item_a, item_b, least(1.0, dot / (na.norm * nb.norm)) AS sim
FROM dot JOIN nrm na ON na.item_id = item_a JOIN nrm nb ON nb.item_id = item_b
WHERE dot <> 0"""

_DIRECTED = """
  ev AS (SELECT DISTINCT user_id, item_id, ts FROM behaviors),
  kev AS (SELECT * FROM ev WHERE user_id IN
           (SELECT user_id FROM ev GROUP BY user_id HAVING count(*) BETWEEN 2 AND 50)),
  cnt AS (SELECT x.item_id AS item_a, y.item_id AS item_b,
                 CAST(sum(CASE WHEN x.ts <= y.ts THEN 1 ELSE 0 END) AS BIGINT) AS n
          FROM kev x JOIN kev y ON x.user_id = y.user_id
           AND NOT (x.item_id = y.item_id AND x.ts = y.ts)
          GROUP BY 1, 2)"""

DIRECTED_COOCCURRENCE_SQL = "WITH" + _DIRECTED + """
SELECT item_a, item_b, n FROM cnt"""

DIRECTED_ITEM_NEIGHBORS_SQL = "WITH" + _DIRECTED + """,
  f AS (SELECT item_id, count(DISTINCT user_id) AS n FROM kev GROUP BY item_id),
  s AS (SELECT item_a AS item_id, item_b AS neighbor_id,
               cnt.n / (sqrt(CAST(fa.n * fb.n AS DOUBLE)) + 1000) AS sim
        FROM cnt JOIN f fa ON fa.item_id = item_a JOIN f fb ON fb.item_id = item_b)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY sim DESC, neighbor_id)
       AS INTEGER) AS rank, neighbor_id, sim
FROM s"""

SYMMETRIZED_NEIGHBORS_SQL = """
WITH e AS (SELECT item_id, neighbor_id, sim FROM stored_similarity WHERE sim IS NOT NULL),
  both_ways AS (SELECT DISTINCT * FROM (
      SELECT item_id, neighbor_id, sim FROM e
      UNION ALL SELECT neighbor_id, item_id, sim FROM e))
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY sim DESC, neighbor_id)
       AS INTEGER) AS rank, neighbor_id, sim
FROM both_ways"""

SEED_JACCARD_NEIGHBORS_SQL = """
WITH b AS (SELECT DISTINCT user_id, item_id FROM behaviors),
  f AS (SELECT item_id, count(*) AS n FROM b GROUP BY item_id),
  c AS (SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS c
        FROM b x JOIN b y ON x.user_id = y.user_id AND x.item_id <> y.item_id
        WHERE x.item_id BETWEEN 1 AND 12 GROUP BY 1, 2),
  cand AS (SELECT s.item_id AS item_a, o.item_id AS item_b,
                  coalesce(CAST(c.c AS DOUBLE) / (s.n + o.n - c.c), 0.0) AS sim
           FROM f s JOIN f o ON s.item_id <> o.item_id
           LEFT JOIN c ON c.item_a = s.item_id AND c.item_b = o.item_id
           WHERE s.item_id BETWEEN 1 AND 12),
  top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_a
                                   ORDER BY sim DESC, item_b) AS r FROM cand) WHERE r <= 2),
  linked AS (SELECT DISTINCT * FROM (SELECT item_a AS item_id, item_b AS neighbor_id, sim FROM top
                                     UNION ALL SELECT item_b, item_a, sim FROM top))
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY sim DESC, neighbor_id)
       AS INTEGER) AS rank, neighbor_id, sim
FROM linked"""

ALBUM_RELATED_ITEMS_SQL = """
WITH b AS (SELECT DISTINCT user_id, item_id FROM behaviors),
  kb AS (SELECT * FROM b WHERE user_id IN
          (SELECT user_id FROM b GROUP BY user_id HAVING count(*) BETWEEN 2 AND 50)),
  f AS (SELECT item_id, count(*) AS n FROM kb GROUP BY item_id),
  c AS (SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS c
        FROM kb x JOIN kb y ON x.user_id = y.user_id AND x.item_id <> y.item_id
        GROUP BY 1, 2),
  s AS (SELECT item_a AS item_id, item_b AS neighbor_id,
               CAST(c AS DOUBLE) / (fa.n + fb.n - c + 100) AS sim
        FROM c JOIN f fa ON fa.item_id = item_a JOIN f fb ON fb.item_id = item_b),
  r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY sim DESC, neighbor_id)
        AS rank FROM s)
SELECT item_id, CAST(rank AS INTEGER) AS rank, neighbor_id, sim FROM r WHERE rank <= 20"""

RATING_COSINE_TOP2_SQL = "WITH" + _CURRENT + """,
  nrm AS (SELECT item_id, sqrt(sum(rating * rating)) AS norm FROM cur GROUP BY item_id),
  dot AS (SELECT x.item_id AS item_a, y.item_id AS item_b, sum(x.rating * y.rating) AS dot
          FROM cur x JOIN cur y ON x.user_id = y.user_id AND x.item_id <> y.item_id
          GROUP BY 1, 2),
  s AS (SELECT item_a AS item_id, item_b AS neighbor_id,
               least(1.0, dot / (na.norm * nb.norm)) AS sim
        FROM dot JOIN nrm na ON na.item_id = item_a JOIN nrm nb ON nb.item_id = item_b
        WHERE dot <> 0),
  r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY sim DESC, neighbor_id)
        AS rank FROM s)
SELECT item_id, CAST(rank AS INTEGER) AS rank, neighbor_id, sim FROM r WHERE rank <= 2"""

NEWCOMER_USER_COSINE_SQL = "WITH" + _CURRENT + """,
  nc AS (SELECT user_id, item_id, max(rating) AS rating FROM newcomer_ratings
         WHERE rating > 0 GROUP BY user_id, item_id),
  nn AS (SELECT user_id, sqrt(sum(rating * rating)) AS norm FROM nc GROUP BY user_id),
  un AS (SELECT user_id, sqrt(sum(rating * rating)) AS norm FROM cur GROUP BY user_id),
  d AS (SELECT nc.user_id AS newcomer_id, cur.user_id, sum(nc.rating * cur.rating) AS dot,
               CAST(count(*) AS INTEGER) AS common
        FROM nc JOIN cur ON nc.item_id = cur.item_id GROUP BY 1, 2)
SELECT newcomer_id, d.user_id, least(1.0, dot / (nn.norm * un.norm)) AS sim, common
FROM d JOIN nn ON nn.user_id = d.newcomer_id JOIN un ON un.user_id = d.user_id
WHERE dot <> 0"""
