"""Find documents with the same text and keep one of each group.

Texts are compared without white space, by their SHA-256 digest. A Misra-Gries sketch finds the
digests that fill a large part of the table. Their groups are counted exactly, each to one row, and
these few rows are broadcast, so the copies of a very common text never meet in one task. All other
digests, whose groups are small, are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .saved import saved, without

#: Digests the sketch counts at a time. One that holds more than about 1/1000 of all rows is found.
SKETCH_ITEMS = 4096
#: Most digests that are treated as frequent; also the most rows that are broadcast.
FREQUENT = 1024


def text_digest() -> Column:
    """SHA-256 of the column ``text`` without white space."""
    return F.sha2(F.translate(F.coalesce("text", F.lit("")), " \t\n\x0b\f\r", ""), 256)


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """For every row of ``documents`` (doc_id, text) the document that stays of its group.

    Returns doc_id, keep_id, group_size, kept and text_sha256. The longest original text stays, then
    the smallest doc_id. A null text counts as empty; empty texts equal each other. Rows that share
    the doc_id that stays all stay, as nothing tells them apart."""
    chars = F.length(F.coalesce("text", F.lit("")))
    digests = saved(documents.select("doc_id", text_digest().alias("text_sha256"), chars.alias("_chars")))
    frequent = (digests.agg(F.expr(f"approx_top_k(text_sha256, {FREQUENT}, {SKETCH_ITEMS})").alias("top"))
                .select(F.explode("top.item").alias("text_sha256")).distinct())
    longest = F.struct(F.col("_chars"), -F.col("doc_id"))
    winners = saved(digests.join(F.broadcast(frequent), "text_sha256").groupBy("text_sha256")
                    .agg((-F.max(longest)["col2"]).alias("keep_id"), F.count("*").alias("group_size")))
    common = digests.join(F.broadcast(winners), "text_sha256")
    group = Window.partitionBy("text_sha256")
    rest = (digests.join(F.broadcast(winners), "text_sha256", "left_anti")
            .withColumns({"keep_id": -F.max(longest).over(group)["col2"], "group_size": F.count("*").over(group)}))
    return common.unionByName(rest).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact duplicates among all landed documents, one row per document."""
    return find_exact_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row for each distinct text; columns stay as they are. Rows are told apart
    by doc_id and text, so another text with the same doc_id stays."""
    dropped = find_exact_duplicates(documents).where("NOT kept").select("doc_id", F.col("text_sha256").alias("digest"))
    return without(documents, dropped, text_digest())
