"""Remove lines that many sites share, such as notices, menus and licence texts.

Every line gets a HyperLogLog sketch of the sites it occurs on; sketches merge by aggregation, so a
very common line costs one small row per task. A sketch decides clear cases. Lines whose estimate
is near the threshold get an exact count. The first document that holds a line keeps it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .saved import saved

#: Sites a line must occur on to count as boilerplate.
MIN_SITES = 5
#: Relative standard error of the sketches, and the errors within which an exact count decides.
SKETCH_ERROR = 0.2
ERRORS = 4


def remove_boilerplate(documents: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``documents`` (doc_id, text and a ``site`` column) without lines found on ``min_sites`` sites.

    Returns doc_id, n_lines, n_removed and the remaining text. Lines are compared as written, by two
    64-bit hashes; lines of white space only are never removed. The document with the smallest
    doc_id of those that hold a line keeps it. A null text stays null and has no lines; a null site
    is no site."""
    def key(line):
        return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"))

    worded = F.filter(F.split("text", "\n"), lambda x: F.length(F.translate(x, " \t\x0b\f\r", "")) > 0)
    lines = saved(documents.select("doc_id", F.col(site).alias("_site"), F.explode(F.array_distinct(F.transform(worded, key))).alias("line")))
    spread = lines.groupBy("line").agg(F.approx_count_distinct("_site", SKETCH_ERROR).alias("about"),
                                       F.count("_site").alias("seen"), F.min("doc_id").alias("first_id"))
    # fewer rows than min_sites can't come from min_sites sites
    spread = saved(spread.where(F.col("seen") >= min_sites))
    low, high = (min_sites * (1 + x * ERRORS * SKETCH_ERROR) for x in (-1, 1))
    near = spread.where(F.col("about").between(low, high)).select("line")
    counted = (lines.join(near, "line", "left_semi").select("line", "_site").distinct()
               .groupBy("line").agg(F.count("_site").alias("exact")))
    common = saved(spread.where(F.col("about") >= low).join(counted, "line", "left")
              .where(F.coalesce("exact", "about") >= min_sites).select("line", "first_id"))
    removed = (lines.join(common, "line").where("doc_id != first_id")
               .groupBy("doc_id").agg(F.collect_set("line").alias("_removed")))
    kept = F.filter(F.split("text", "\n"), lambda x: ~F.coalesce(F.array_contains("_removed", key(x)), F.lit(False)))
    return (documents.select("doc_id", "text").join(removed, "doc_id", "left").withColumn("_kept", kept)
            .select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce(F.size(F.split("text", "\n")) - F.size("_kept"), F.lit(0)).cast("long").alias("n_removed"),
                    F.array_join("_kept", "\n").alias("text")))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed documents without the lines that many sources share."""
    return remove_boilerplate(read_table(spark, tables_dir, "documents", ["doc_id", "text", "source"]))
