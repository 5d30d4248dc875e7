"""Issue elements: validity rules, the option field and the seven-column flat form.

An element is checked in a fixed order and rejected by the first failing check:

* ``not_object``       -- the element is not a JSON object;
* ``key_absent``       -- it has no ``key`` member (a null key passes);
* ``fields_invalid``   -- ``fields`` is absent, null or not an object;
* ``status_invalid``   -- ``status`` is present but null or not an object;
* ``assignee_invalid`` -- ``assignee`` is present but null or not an object;
* ``option_invalid``   -- the option field is a non-empty string, a non-zero number, ``true``,
  a non-empty object, or an array whose first element is not an object.

Absent members never reject. Accepted elements flatten with the export's defaults for absent
values (``No Summary``, ``No Created Date``, ``No Status``, ``Unassigned``, ``Others``), ``''`` for
a JSON null, and the export's text form for other values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.jsonvalue import (
    NUMBER_KINDS, as_string, display_text, is_falsy, is_object, kind, member, members_struct,
)
from ..functions.timefmt import time_text_instant

# Defaults written for absent values.
DEFAULT_SUMMARY = "No Summary"
DEFAULT_STATUS = "No Status"
DEFAULT_ASSIGNEE = "Unassigned"
DEFAULT_CREATED = "No Created Date"
DEFAULT_OPTION = "Others"

# Column names of the flat issue table, and the export's CSV header for them.
ISSUE_COLUMNS = ("project", "key", "status", "assignee", "created", "summary", "improvement_type")
ISSUE_CSV_HEADER = ("Project", "Key", "Status", "Assignee", "Created", "Summary", "Improvement Type")

REJECT_REASONS = (
    "not_object", "key_absent", "fields_invalid", "status_invalid", "assignee_invalid", "option_invalid",
)


def _present_not_object(v: Column) -> Column:
    return v.isNotNull() & ~is_object(v)


def _null_as_absent(v: Column, enabled: bool) -> Column:
    return F.when(~F.is_variant_null(v), v) if enabled else v


def option_valid(option: Column) -> Column:
    """Whether the option field's value can be read: empty values (absent, null, false, 0, '',
    [], {}) and non-empty arrays whose first element is an object."""
    first = F.try_variant_get(option, "$[0]", "variant")
    return is_falsy(option) | (F.coalesce(kind(option) == F.lit("ARRAY"), F.lit(False)) & is_object(first))


def option_text(option: Column, written: Column | None = None) -> Column:
    """Improvement type for a valid option value: the first element's ``value`` member, 'Others'
    for an empty option or a first element without ``value``, '' when ``value`` is null."""
    value = F.try_variant_get(option, "$[0].value", "variant")
    return F.when(is_falsy(option), F.lit(DEFAULT_OPTION)).otherwise(
        F.coalesce(display_text(value, written), F.lit(DEFAULT_OPTION))
    )


def with_issue_parts(elements: DataFrame, option_field: str, issue_col: str = "issue",
                     null_as_missing: bool = False) -> DataFrame:
    """Add the members the rules look at (``_key``, ``_f`` with the fields of interest,
    ``_status``, ``_assignee``, ``_option``), the object tests and the rejection ``reason``
    (NULL when accepted). Each object is read once into a struct of its relevant members.

    By default a JSON null ``status`` or ``assignee`` rejects the issue, as the export always
    did; with ``null_as_missing`` such a value counts as absent and the issue is kept with the
    default text."""
    issue = F.col(issue_col)
    top = members_struct(issue, ["key", "fields"])
    df = elements.withColumn("_top", top).withColumn("_is_obj", F.col("_top").isNotNull())
    field_names = ["summary", "created", "status", "assignee", option_field]
    df = (
        df.withColumn("_key", F.col("_top.key"))
        .withColumn("_fields", F.col("_top.fields"))
        .withColumn("_f", members_struct("_fields", field_names))
        .withColumn("_fields_ok", F.col("_f").isNotNull())
        .withColumn("_status", _null_as_absent(F.col("_f.status"), null_as_missing))
        .withColumn("_assignee", _null_as_absent(F.col("_f.assignee"), null_as_missing))
        .withColumn("_option", F.col("_f")[option_field])
        .drop("_top")
    )
    # the values as written, for numbers that a variant would change
    name = option_field.replace("`", "``")
    written = F.col("issue_text") if "issue_text" in elements.columns else F.lit(None).cast("string")
    df = df.withColumn("_written", F.from_json(written, (
        "key string, fields struct<summary:string,created:string,status:struct<name:string>,assignee:struct<displayName:string>,"
        f"`{name}`:array<struct<value:string>>>")))
    df = df.withColumn("_written_option", F.get(F.col("_written.fields")[option_field], 0)["value"])
    reason = (
        F.when(~F.col("_is_obj"), F.lit("not_object"))
        .when(F.col("_key").isNull(), F.lit("key_absent"))
        .when(~F.col("_fields_ok"), F.lit("fields_invalid"))
        .when(_present_not_object(F.col("_status")), F.lit("status_invalid"))
        .when(_present_not_object(F.col("_assignee")), F.lit("assignee_invalid"))
        .when(~option_valid(F.col("_option")), F.lit("option_invalid"))
    )
    return df.withColumn("reason", reason)


def flat_columns(project_col: str = "project") -> list[Column]:
    """The seven text columns of an accepted element prepared by ``with_issue_parts``."""
    def shown(value: Column, written: str, default: str) -> Column:
        return F.coalesce(display_text(value, F.col(f"_written.{written}")), F.lit(default))

    status_name = F.try_variant_get(F.col("_status"), "$.name", "variant")
    assignee_name = F.try_variant_get(F.col("_assignee"), "$.displayName", "variant")
    return [
        F.col(project_col).alias("project"),
        shown(F.col("_key"), "key", "").alias("key"),
        shown(status_name, "fields.status.name", DEFAULT_STATUS).alias("status"),
        shown(assignee_name, "fields.assignee.displayName", DEFAULT_ASSIGNEE).alias("assignee"),
        shown(F.col("_f.created"), "fields.created", DEFAULT_CREATED).alias("created"),
        shown(F.col("_f.summary"), "fields.summary", DEFAULT_SUMMARY).alias("summary"),
        option_text(F.col("_option"), F.col("_written_option")).alias("improvement_type"),
    ]


def split_invalid_issues(elements: DataFrame, option_field: str,
                         null_as_missing: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split exploded elements into accepted rows (with the parts added) and rejected rows
    ``(response_id, pos, project, reason)``. Every element lands in exactly one of the two."""
    parts = with_issue_parts(elements, option_field, null_as_missing=null_as_missing)
    ok = parts.where(F.col("reason").isNull())
    rejected = parts.where(F.col("reason").isNotNull()).select("response_id", "pos", "project", "reason")
    return ok, rejected


def flatten_issues(elements: DataFrame, option_field: str, null_as_missing: bool = False) -> DataFrame:
    """Accepted elements as the seven text columns, keyed by ``(response_id, pos)``."""
    ok, _ = split_invalid_issues(elements, option_field, null_as_missing)
    return ok.select("response_id", "pos", *flat_columns())


def first_option(elements: DataFrame, option_field: str) -> DataFrame:
    """The option field of each element whose ``fields`` is an object: the improvement type and
    whether the value can be read at all (``option_valid``); invalid values give NULL."""
    parts = with_issue_parts(elements, option_field).where(F.col("_fields_ok"))
    valid = option_valid(F.col("_option"))
    return parts.select(
        "response_id", "pos",
        F.when(valid, option_text(F.col("_option"), F.col("_written_option"))).alias("improvement_type"),
        valid.alias("option_valid"),
    )


def ranking_columns(issue_col: str = "issue") -> list[Column]:
    """``_created_at`` (instant of fields.created, NULL when not a tracker time text) and
    ``_key_text`` (the key when it is a string) used to order candidates."""
    issue = F.col(issue_col)
    created = F.try_variant_get(issue, "$.fields.created", "variant")
    return [
        time_text_instant(as_string(created)).alias("_created_at"),
        as_string(member(issue, "key")).alias("_key_text"),
    ]


__all__ = [
    "ISSUE_COLUMNS", "ISSUE_CSV_HEADER", "NUMBER_KINDS", "REJECT_REASONS", "first_option",
    "flat_columns", "flatten_issues", "option_text", "option_valid", "ranking_columns",
    "split_invalid_issues", "with_issue_parts",
]
