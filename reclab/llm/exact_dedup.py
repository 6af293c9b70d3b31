"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reclab.llm.common import folded, in_shared_slot, marked, shared_slots, slot_of
from reclab.session import checkpointed
from reclab.sources.tables import read_table

#: What ``document_copies`` returns, as SQL over the table ``documents``.
DOCUMENT_COPIES_SQL = """
WITH folded AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                    'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents),
ranked AS (
    SELECT *, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
           row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id DESC NULLS LAST) AS place
    FROM folded WINDOW same AS (PARTITION BY text_sha256))
SELECT doc_id, keep_id, group_size, place = 1 AS kept, text_sha256 FROM ranked
"""


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                prefix_chars: int = 128, slots: int = 1 << 20,
                digest_all: bool = False) -> DataFrame:
    """Group texts that are equal after lower-casing A-Z.

    Returns one row per row of ``docs``: the id, ``keep_id`` (the largest id of the group),
    ``group_size``, ``kept`` (true for exactly one row of each group, one with that id) and
    ``text_sha256``. Lengths are counted first; prefixes are hashed only where another text may
    have the same length, and whole texts only where another may share length and prefix. The
    digest of a text that is alone by then is null unless ``digest_all`` asks for it.

    Null texts count as empty. Repeated rows are copies of each other. An id may be null; it is
    kept only when the whole group has no other. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.octet_length(text_col), F.lit(0)).alias("n"))
    sized = rows.withColumn("_slot", slot_of("n", slots=slots))
    by_length = in_shared_slot(sized, shared_slots(sized.select("_slot")), "same_length")
    prefix = folded(F.substring("text", 1, prefix_chars))
    begun = by_length.withColumn(
        "_slot", F.when(F.col("same_length"), slot_of("n", prefix, slots=slots)))
    survivors = shared_slots(begun.where("same_length").select("_slot"))
    by_prefix = in_shared_slot(begun, survivors, "same_prefix")
    whole = F.sha2(folded("text"), 256)
    hashed = checkpointed(by_prefix.select(
        "id", "same_prefix",
        (whole if digest_all else F.when(F.col("same_prefix"), whole)).alias("text_sha256")))

    # Repeated ids are counted first, so that exactly one row of a group is kept.
    counted = hashed.where("same_prefix").groupBy("text_sha256", "id").agg(F.count("*").alias("m"))
    groups = counted.groupBy("text_sha256").agg(F.max("id").alias("keep_id"),
                                                F.sum("m").alias("group_size"))
    matched = (counted.join(groups, "text_sha256")
               .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("m").cast("int"))))
               .select("id", "keep_id", "group_size",
                       (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1))
                       .alias("kept"), "text_sha256"))
    alone = hashed.where("NOT same_prefix").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    return matched.unionByName(alone).withColumnRenamed("id", id_col)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without all but one row of each group of equal texts: that with the largest id.

    All columns stay as they are. Repeated rows with one id and one text count as copies too.
    """
    copies = (find_copies(docs, id_col, text_col).where("group_size > 1")
              .groupBy(F.col(id_col).alias("_id"), F.col("text_sha256").alias("_text_sha256"))
              .agg(F.max("kept").alias("_kept")))
    digest = F.sha2(folded(text_col), 256)
    met, others = marked(docs, [F.col(id_col), digest], copies)
    kept = met.where("_kept").withColumn("_digest", digest).dropDuplicates(["_digest"])
    return (others.unionByName(met.where("_kept IS NULL").drop("_kept"))
            .unionByName(kept.drop("_kept", "_digest")))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays, the size of its group and the text's digest."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return find_copies(docs, digest_all=True)
