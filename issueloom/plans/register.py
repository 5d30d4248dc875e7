"""One register of every issue that any feed knows.

The export loses issues, for example unassigned ones. Responses, captured pages and snapshots still show
them, so the register takes each field from whichever feed has its newest value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.jsonvalue import INEXACT_NUMBER, as_string, member
from ..operators import issues as iss
from ..operators import responses as resp
from .export import DEFAULT_OPTION_FIELD, load_captures_as_responses, load_responses
from .exportlog import load_log
from .snapshots import load_snapshots

FIELDS = ("status", "assignee", "summary", "created", "improvement_type")
# Texts that stand for a missing value.
NO_VALUES = ("", iss.DEFAULT_STATUS, iss.DEFAULT_SUMMARY, iss.DEFAULT_CREATED)


def issue_sightings(issues: DataFrame, key: Column, option_field: str) -> DataFrame:
    """``(key, at, fields..., in_export)`` of each JSON object in ``issues`` (at, issue, issue_text). Values
    that aren't texts are NULL; an issue that is expressly nobody's is ``Unassigned``."""
    parts = iss.with_issue_parts(issues, option_field).where("_is_obj")
    assignee = F.when(F.is_variant_null("_assignee"), F.lit(iss.DEFAULT_ASSIGNEE)).otherwise(as_string(member("_assignee", "displayName")))
    option = F.when(F.col("_fields_ok") & iss.option_valid(F.col("_option")), iss.option_text(F.col("_option"), F.col("_written_option")))
    return parts.select(
        key.alias("key"), "at", as_string(member("_status", "name")).alias("status"), assignee.alias("assignee"),
        as_string("_f.summary").alias("summary"), as_string("_f.created").alias("created"), option.alias("improvement_type"),
        F.lit(False).alias("in_export"))


def issue_register(spark: SparkSession, tables_dir: str, option_field: str = DEFAULT_OPTION_FIELD) -> DataFrame:
    """One row per issue key: the newest known value of each field, when the issue was first and last seen,
    and whether the export has it. Of several values at one instant the greatest text counts."""
    def fetched(parsed: DataFrame) -> DataFrame:
        elements = resp.explode_elements(parsed, ["fetched_at"]).withColumnRenamed("fetched_at", "at")
        return issue_sightings(elements, as_string("_key"), option_field)

    log = load_log(spark, tables_dir, ["key", "exported_at", *FIELDS]).select(
        "key", F.col("exported_at").alias("at"), *FIELDS, F.lit(True).alias("in_export"))
    documents = load_snapshots(spark, tables_dir, ["issue_key", "fetched_at", "doc"]).select(
        "issue_key", F.col("fetched_at").alias("at"), F.try_parse_json("doc").alias("issue"),
        F.when(F.col("doc").rlike(INEXACT_NUMBER), F.col("doc")).alias("issue_text"))
    # a snapshot whose document isn't an object still shows that the issue exists
    documents = documents.withColumn("issue", F.when(iss.is_object("issue"), F.col("issue")).otherwise(F.parse_json(F.lit("{}"))))
    pages = load_captures_as_responses(spark, tables_dir)
    sightings = (log.unionByName(fetched(resp.parse_responses(load_responses(spark, tables_dir))))
                 .unionByName(fetched(resp.parse_responses(pages, has_body=F.col("has_body"))))
                 .unionByName(issue_sightings(documents, F.col("issue_key"), option_field)))

    def newest(c: str) -> Column:
        return F.max(F.when(~F.col(c).isin(*NO_VALUES), F.struct("at", c)))[c].alias(c)

    return sightings.where("key != ''").groupBy("key").agg(
        *[newest(c) for c in FIELDS], F.min("at").alias("first_seen"), F.max("at").alias("last_seen"), F.max("in_export").alias("in_export"))
