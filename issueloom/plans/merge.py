"""The summary merge: the issue export's summaries and the weekly sheets' summary column stacked
into one ``(summary, source)`` table, plus checks of the sheets before they are merged.

Sources keep their rows, order of arrival and duplicates: this is a union, never a match. A sheet's
summary column is found by name ignoring case but not spaces; of several spellings the first in
the header wins, and if that exact spelling repeats its last column is used. A sheet without such
a column, or a record too short to reach it, contributes ''.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sheets import sheet_facts, sheet_records
from ..sources.tables import read_table

EXPORT_SOURCE = "exported_issues"
TOTAL_SOURCE = "total"
SUMMARY_HEADER = "summary"


def load_sheets(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] = ("file_id",)) -> DataFrame:
    return read_table(spark, tables_dir, "sheet_files", [*columns, "content"])


def summary_column_pos(header: Column, name: str = SUMMARY_HEADER) -> Column:
    """1-based position of the column named ``name`` ignoring case (not spaces), NULL if none:
    the first matching spelling decides, and its last exact occurrence is used."""
    spelling = F.get(F.filter(header, lambda h: F.lower(h) == F.lit(name)), 0)
    return F.when(
        spelling.isNotNull(), F.size(header) - F.array_position(F.reverse(header), spelling) + 1
    ).cast("int")


def summary_header_name(header: Column, name: str = SUMMARY_HEADER) -> Column:
    return F.get(F.filter(header, lambda h: F.lower(h) == F.lit(name)), 0)


def sheet_label(file_name: Column) -> Column:
    """A sheet's source label: its file name without a final '.csv' in any case."""
    return F.regexp_replace(file_name, r"(?i)\.csv$", "")


def scan_sheet_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data record of every uploaded sheet with the sheet's header."""
    records = sheet_records(load_sheets(spark, tables_dir))
    return records.where(F.col("record_no") >= 1)


def select_column_ci(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sheet with a header: the summary column chosen as the merge chooses it."""
    headers = sheet_records(load_sheets(spark, tables_dir)).where(F.col("record_no") == 0)
    return headers.select(
        "file_id", summary_column_pos(F.col("header")).alias("column_pos"),
        summary_header_name(F.col("header")).alias("header_name"),
    )


def merged_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(summary, source, file_id, record_no)``: export rows first, then every sheet record."""
    export = read_table(spark, tables_dir, "exported_issues", ["summary"]).select(
        F.coalesce("summary", F.lit("")).alias("summary"), F.lit(EXPORT_SOURCE).alias("source"),
        F.lit(None).cast("bigint").alias("file_id"), F.lit(None).cast("bigint").alias("record_no"),
    )
    sheets = load_sheets(spark, tables_dir, ("file_id", "file_name"))
    records = sheet_records(sheets).where(F.col("record_no") >= 1)
    pos = summary_column_pos(F.col("header"))
    cell = F.when(pos.isNotNull() & (F.size("cells") >= pos), F.get(F.col("cells"), pos - 1))
    rows = records.select(
        F.coalesce(cell, F.lit("")).alias("summary"), sheet_label(F.col("file_name")).alias("source"),
        F.col("file_id").cast("bigint"), F.col("record_no").cast("bigint"),
    )
    return export.unionByName(rows)


def merge_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged summary table of the export and the weekly sheets."""
    return merged_summaries(spark, tables_dir)


def source_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged rows per source label (0 for sources that gave nothing) and in total."""
    merged = merged_summaries(spark, tables_dir)
    counts = merged.groupBy("source").agg(F.count("*").alias("rows"))
    labels = read_table(spark, tables_dir, "sheet_files", ["file_name"]).select(sheet_label(F.col("file_name")).alias("source")).union(
        spark.range(1).select(F.lit(EXPORT_SOURCE).alias("source"))
    ).distinct()
    per_source = labels.join(counts, "source", "left").select(
        "source", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )
    # The total is summed from the per-source counts, so the merged rows are read once.
    total = counts.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows")).select(
        F.lit(TOTAL_SOURCE).alias("source"), "rows")
    return per_source.unionByName(total)


def sheet_header_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploaded sheet: header, summary column, case clashes, records, short records,
    byte-order mark and line endings."""
    sheets = load_sheets(spark, tables_dir, ("file_id", "file_name"))
    facts = sheet_facts(sheets)
    lowered = F.transform("header", lambda h: F.lower(h))
    return facts.join(sheets.select("file_id", "file_name"), "file_id").select(
        "file_id", "file_name", "header", summary_column_pos(F.col("header")).alias("column_pos"),
        (F.size(F.array_distinct(lowered)) < F.size("header")).alias("case_clash"),
        "records", "short_records", "bom", "line_ending",
    )


def summary_overlap_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summaries (exact text, not '') found both in the export and in at least one sheet."""
    merged = merged_summaries(spark, tables_dir).where(F.col("summary") != "")
    from_export = F.col("file_id").isNull()
    agg = merged.groupBy("summary").agg(
        F.count_if(from_export).alias("issue_rows"), F.count_if(~from_export).alias("sheet_rows"),
        F.countDistinct("file_id").alias("sheets"),
    )
    return agg.where((F.col("issue_rows") > 0) & (F.col("sheet_rows") > 0))
