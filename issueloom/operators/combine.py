"""Stacking differently shaped tables on one shared column, with provenance and counts.

These are unions, never matches: every input row stays, duplicates and all, and each row is
labelled with where it came from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def resolve_column_ci(columns: list[str], name: str) -> str | None:
    """The column matching ``name`` ignoring case but not spaces; of several spellings the first
    in ``columns`` wins. None when nothing matches."""
    wanted = name.lower()
    for c in columns:
        if c.lower() == wanted:
            return c
    return None


def select_column_ci(df: DataFrame, name: str, alias: str | None = None) -> Column:
    """The column ``name`` of ``df`` matched ignoring case, with NULL read as ''; a constant ''
    when ``df`` has no such column (every row stays). The name is resolved once, when the plan
    is built."""
    found = resolve_column_ci(df.columns, name)
    col = F.coalesce(df[f"`{found}`"], F.lit("")) if found is not None else F.lit("")
    return col.alias(alias or name)


def tag_source(df: DataFrame, label: str, column: str = "source") -> DataFrame:
    """Add a constant provenance column."""
    return df.withColumn(column, F.lit(label))


def union_sources(sources: dict[str, DataFrame], column: str = "summary", label_column: str = "source") -> DataFrame:
    """UNION ALL of any number of tables on one shared column picked ignoring case, each row
    labelled with its source; sources follow the order of ``sources``."""
    parts = [tag_source(df.select(select_column_ci(df, column)), label, label_column) for label, df in sources.items()]
    if not parts:
        raise ValueError("no sources given")
    return reduce(lambda a, b: a.unionByName(b), parts)


def source_counts(merged: DataFrame, labels: list[str], label_column: str = "source", total_label: str = "total") -> DataFrame:
    """Rows per label (0 for a label with no rows) plus one ``total`` row, from one aggregation
    with a conditional count per label."""
    aggs = [F.count_if(F.col(label_column) == F.lit(label)).alias(f"_{i}") for i, label in enumerate(labels)]
    aggs.append(F.count("*").alias("_total"))
    wide = merged.agg(*aggs)
    pairs = [F.struct(F.lit(label).alias(label_column), F.col(f"_{i}").alias("rows")) for i, label in enumerate(labels)]
    pairs.append(F.struct(F.lit(total_label).alias(label_column), F.col("_total").alias("rows")))
    return wide.select(F.inline(F.array(*pairs)))


def concat_tables(tables: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name of same-shaped batches; repeated keys stay."""
    if not tables:
        raise ValueError("no tables given")
    return reduce(lambda a, b: a.unionByName(b), tables)


def reported_totals(parsed_responses: DataFrame) -> DataFrame:
    """Each project's match count as the tracker reported it (NULL when absent), per response."""
    return parsed_responses.select("response_id", "fetch_run", "project", "total")



def filter_projects(df: DataFrame, projects: list[str] | DataFrame, column: str = "project") -> DataFrame:
    """Rows whose ``column`` equals one of ``projects`` exactly (case-sensitive, no trimming).
    ``projects`` is a list of names or a one-column DataFrame of them; a DataFrame is joined as a
    semi join, broadcast only after a size check."""
    from .sizing import broadcast_if_small

    if isinstance(projects, list):
        return df.where(F.col(column).isin(*projects))
    names = projects.select(F.col(projects.columns[0]).alias(column)).distinct()
    return df.join(broadcast_if_small(names), column, "left_semi")
