"""Token counts of documents from the piece counts of distinct pre-tokens."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reclab.llm.common import small_slices, text_slices
from reclab.session import checkpointed
from reclab.sources.tables import read_table

#: Frequent pre-tokens whose piece counts every task keeps, and the longest of them in bytes.
#: Together they bound what is broadcast (18 MB). All others are joined.
FREQUENT, FREQUENT_BYTES = 500_000, 32


def _pre_tokens(texts: pa.Array) -> pa.ListArray:
    """Parts between ASCII white space, which this kind of tokenizer never joins into one piece."""
    return pc.ascii_split_whitespace(pc.fill_null(texts, ""))


def count_pre_tokens(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Each distinct pre-token of the whole table with its frequency ``n``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            found = _pre_tokens(batch.column("text")).flatten().value_counts()
            yield pa.RecordBatch.from_arrays(
                [found.field("values"), found.field("counts")], ["piece", "n"])

    return (docs.select(F.col(text_col).alias("text"))
            .mapInArrow(counted, "piece string, n long").where("piece <> ''")
            .groupBy("piece").agg(F.sum("n").alias("n")))


def tokenize_counts(pieces: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add ``tokens``, the number of tokens of each distinct ``piece``."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks of an executor share its cores
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in text_slices(batches, "piece", 1 << 20):
            found = tokenizer.encode_batch(batch.column("piece").to_pylist(),
                                           add_special_tokens=False)
            yield batch.append_column("tokens", pa.array([len(x) for x in found], pa.int64()))

    return pieces.mapInArrow(encoded, "piece string, n long, tokens long")


def frequent_pieces(pieces: DataFrame) -> pa.Table:
    """The most frequent pre-tokens with their token counts: ``FREQUENT`` of them at most.

    The frequency from which they are taken comes from a histogram over powers of two, split
    into eighths, so nothing is sorted.
    """
    short = pieces.where(F.octet_length("piece") <= FREQUENT_BYTES).withColumn(
        "level", F.floor(F.log2("n") * 8))
    least, total = None, 0
    for level, count in sorted(short.groupBy("level").count().collect(), reverse=True):
        total += count
        if total > FREQUENT:
            break
        least = level
    chosen = short.where(F.lit(False) if least is None else F.col("level") >= least)
    return chosen.select("piece", "tokens").toArrow()


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Number of tokens of every text, without making its token ids.

    Every distinct pre-token of the table is tokenized once. Each document's frequencies of
    pre-tokens are then joined to those counts and summed: the frequent ones, which make up most
    of any text, against a table of bounded size inside each task, the others by a shuffle join.
    The tokenizer must not join characters across white space nor mark it, as word-level BPE does.
    Special tokens written out in a text count as the library reads them; none is added.

    Returns the id, ``n_bytes`` (UTF-8) and ``n_tokens``, one row per row of ``docs``. Null texts
    count as empty and have no tokens. Repeated rows get a row each. An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    pieces = checkpointed(tokenize_counts(count_pre_tokens(docs, text_col), tokenizer_json))
    known = spark.sparkContext.broadcast(frequent_pieces(pieces).combine_chunks())

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = known.value
        words = pa.array(table.column("piece").to_pylist(), pa.string())
        tokens = np.append(table.column("tokens").to_numpy(), 0)
        for batch in small_slices(batches):
            parts = _pre_tokens(batch.column("text"))
            doc, flat = pc.list_parent_indices(parts), parts.flatten()
            at = pc.index_in(flat, value_set=words)
            sums = np.bincount(doc.to_numpy(), minlength=len(batch),
                               weights=tokens[pc.fill_null(at, len(words)).to_numpy()])
            rare = pc.and_(pc.is_null(at), pc.not_equal(flat, ""))
            rest = (pa.table({"row": doc.filter(rare), "piece": flat.filter(rare)})
                    .group_by(["row", "piece"]).aggregate([([], "count_all")]))
            ids, keys = batch.column("id"), batch.column("key")
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            # A document's own row has a key that no pre-token equals, and that spreads evenly.
            own = pc.binary_join_element_wise("", keys.cast(pa.string()), " ")
            one = pa.array(np.ones(len(batch), np.int64))
            yield pa.RecordBatch.from_arrays(
                [ids, keys, own, pa.array(sums.astype(np.int64)), one, sizes], FREQUENCY_NAMES)
            if rest.num_rows:
                row, nil = rest.column("row").combine_chunks(), pa.array(
                    np.zeros(rest.num_rows, np.int64))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(row), keys.take(row), rest.column("piece").combine_chunks(),
                     rest.column("count_all").combine_chunks(), nil, nil], FREQUENCY_NAMES)

    # Ids tell the documents apart; the key only separates different texts under one id.
    rows = docs.select(F.col(id_col).alias("id"), F.hash(text_col).alias("key"),
                       F.col(text_col).alias("text"))
    kind = dict(rows.dtypes)["id"]
    parts = rows.mapInArrow(frequencies, f"id {kind}, key int, piece string, n long, "
                                         "copies long, n_bytes long")
    # A document's own row matches no pre-token and brings the tokens of its frequent ones.
    summed = (parts.join(pieces.select("piece", "tokens"), "piece", "left").groupBy("id", "key")
              .agg(F.sum(F.col("n") * F.coalesce("tokens", F.lit(1))).alias("n_tokens"),
                   F.sum("copies").alias("copies"), F.sum("n_bytes").alias("n_bytes")))
    # Rows equal in id and text are summed together, so the sums are dealt out among them again.
    return summed.select(F.col("id").alias(id_col), F.expr("n_bytes DIV copies").alias("n_bytes"),
                         F.expr("n_tokens DIV copies").alias("n_tokens"),
                         F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_copy")
                         ).drop("_copy")


FREQUENCY_NAMES = ["id", "key", "piece", "n", "copies", "n_bytes"]


def document_token_counts(spark: SparkSession, data_dir: str,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, and whether they exceed a context of 2048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    counts = count_tokens(docs, os.path.join(folder, "word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)
