"""Landed search responses: parse once, decide usability, explode the issue elements.

A response is *usable* when its body is one JSON value whose root is an object and whose
``issues`` member is absent, an array, a string or an object. Otherwise it is set aside with a
reason, and only that response is lost: other projects and runs are unaffected.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.jsonvalue import INEXACT_NUMBER, as_integer, is_object, kind, member, with_parsed_json

REASON_INVALID_JSON = "invalid_json"
REASON_ROOT_NOT_OBJECT = "root_not_object"
REASON_ISSUES_INVALID = "issues_invalid"
REASON_NO_PAYLOAD = "no_payload"


def _first_text_char(body: Column) -> Column:
    # The root kind of a valid JSON text is fixed by its first non-blank character, so testing it
    # avoids walking the whole parsed document.
    return F.substring(F.ltrim(body, F.lit(" \t\r\n")), 1, 1)


def parse_responses(responses: DataFrame, body_col: str = "body", has_body: Column | None = None) -> DataFrame:
    """Parse each body once and add the response-level facts.

    Adds ``doc`` (VARIANT), ``issues_arr`` (ARRAY<VARIANT>, NULL unless ``issues`` is an array),
    ``usable``, ``reason``, ``total`` and ``issue_count``, and drops the body text. ``issue_texts`` keeps the
    elements' own texts where a number in them may need it, else NULL. ``has_body``
    marks rows that carry a body at all; rows without one get ``reason = 'no_payload'``.
    """
    body = F.col(body_col)
    written = F.when(body.rlike(INEXACT_NUMBER), F.from_json(body, "issues array<string>")["issues"])
    parsed = with_parsed_json(responses, body_col, "doc", extra={"_root_char": _first_text_char(body), "issue_texts": written})
    issues = member("doc", "issues")
    issues_arr = F.try_variant_get(F.col("doc"), "$.issues", "array<variant>")
    bad_issues = issues.isNotNull() & issues_arr.isNull() & (
        F.is_variant_null(issues) | ~kind(issues).isin("STRING", "OBJECT")
    )
    reason = (
        F.when(F.col("doc").isNull(), F.lit(REASON_INVALID_JSON))
        .when(F.col("_root_char") != F.lit("{"), F.lit(REASON_ROOT_NOT_OBJECT))
        .when(bad_issues, F.lit(REASON_ISSUES_INVALID))
    )
    if has_body is not None:
        reason = F.when(~has_body, F.lit(REASON_NO_PAYLOAD)).otherwise(reason)
    out = (
        parsed.withColumn("reason", reason)
        .withColumn("usable", F.col("reason").isNull())
        .withColumn("issues_arr", F.when(F.col("usable"), issues_arr))
        .withColumn("total", F.when(F.col("usable"), as_integer(member("doc", "total"))))
        .withColumn("issue_count", F.coalesce(F.size("issues_arr"), F.lit(0)).cast("int"))
        .drop("_root_char")
    )
    return out


def scan_responses(responses: DataFrame) -> DataFrame:
    """One row per response: usable, reason, reported total and number of issue elements."""
    return parse_responses(responses).select(
        "response_id", "fetch_run", "project", "fetched_at", "usable", "reason",
        F.col("total").cast("bigint").alias("total"), "issue_count",
    )


def split_invalid_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed usable responses, and the unusable ones ``(response_id, fetch_run, project,
    fetched_at, reason)``; a bad response costs only itself."""
    parsed = parse_responses(responses)
    rejected = parsed.where(~F.col("usable")).select("response_id", "fetch_run", "project", "fetched_at", "reason")
    return parsed.where(F.col("usable")), rejected


def rejected_responses(responses: DataFrame) -> DataFrame:
    """The quarantine of unusable responses, each with its reason and body length."""
    with_len = responses.withColumn("body_length", F.length("body").cast("int"))
    return (
        parse_responses(with_len)
        .where(~F.col("usable"))
        .select("response_id", "fetch_run", "project", "fetched_at", "reason", "body_length")
    )


def explode_elements(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of the ``issues`` array of each usable response, with its 0-based
    ``pos``. Elements of every JSON type are kept; ``issue`` is the element as VARIANT, and
    ``issue_text`` its own text where a number in it may need that."""
    # ``issues_arr`` is NULL unless the response is usable and ``issues`` is an array. The outer
    # generator plus a filter on its output keeps Spark from inferring a size filter that would
    # re-evaluate the array below the generator.
    exploded = parsed.select(*keep, "issue_texts", F.posexplode_outer("issues_arr").alias("pos", "issue"))
    return exploded.where(F.col("pos").isNotNull()).select(
        *keep, F.col("pos").cast("int"), "issue", F.get("issue_texts", "pos").alias("issue_text"))


def explode_issues(responses: DataFrame) -> DataFrame:
    """Issue elements of usable responses as JSON text."""
    parsed = parse_responses(responses)
    return explode_elements(parsed, ["response_id", "fetch_run", "project"]).select(
        "response_id", "fetch_run", "project", "pos", F.to_json("issue").alias("issue")
    )


# Members kept by the search request: the issue's own and those inside ``fields``.
ISSUE_MEMBERS = ("key", "fields")
FIELD_MEMBERS = ("summary", "status", "assignee", "created")


def select_fields(elements: DataFrame, option_field: str) -> DataFrame:
    """Narrow object elements to ``key`` and ``fields``, and ``fields`` (when an object) to the
    requested fields, values unchanged. Absent members stay absent, null members stay null.

    ``to_variant_object`` over a struct of the kept members writes a missing member as absent, so
    the result is rebuilt as JSON text only from the members that exist.
    """
    issue = F.col("issue")
    fields = member(issue, "fields")
    wanted = FIELD_MEMBERS + (option_field,)

    def pair(name: str, value: Column) -> Column:
        # '"name":<json>' for a present member, NULL when absent (concat_ws skips NULLs).
        return F.when(value.isNotNull(), F.concat(F.lit(json.dumps(name) + ":"), F.to_json(value)))

    narrowed_fields = F.when(
        is_object(fields),
        F.concat(F.lit("{"), F.concat_ws(",", *[pair(n, member(fields, n)) for n in wanted]), F.lit("}")),
    ).otherwise(F.to_json(fields))
    key_pair = pair("key", member(issue, "key"))
    fields_pair = F.when(fields.isNotNull(), F.concat(F.lit(json.dumps("fields") + ":"), narrowed_fields))
    text = F.concat(F.lit("{"), F.concat_ws(",", key_pair, fields_pair), F.lit("}"))
    return elements.where(is_object(issue)).select("response_id", "pos", "project", text.alias("issue"))


# The opening tag is '<pre>' or '<pre' + white space + attributes; both tags match in any case.
PRE_PAYLOAD_REGEX = r"(?is)<pre(?:>|\s[^>]*>)(.*?)</pre>"
# Entities decoded in the payload, in order; '&amp;' comes last so '&amp;lt;' becomes '&lt;'.
HTML_ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&"))


def pre_payload(html: Column) -> Column:
    """Entity-decoded text of the first complete ``<pre>`` element, NULL when there is none."""
    has = html.rlike(PRE_PAYLOAD_REGEX)
    text = F.regexp_extract(html, PRE_PAYLOAD_REGEX, 1)
    for entity, char in HTML_ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.when(has, text)


def extract_payload(captures: DataFrame) -> DataFrame:
    """The JSON payload of each captured result page."""
    payload = pre_payload(F.col("html"))
    return captures.select(
        "capture_id", "fetch_run", "project",
        payload.isNotNull().alias("has_payload"), payload.alias("payload"),
    )


def captures_as_responses(captures: DataFrame) -> DataFrame:
    """Captured pages in the shape of landed responses: capture_id stands for response_id and the
    payload for the body; ``has_body`` is false for pages without a payload."""
    payload = pre_payload(F.col("html"))
    return captures.select(
        F.col("capture_id").alias("response_id"), "fetch_run", "project",
        F.col("captured_at").alias("fetched_at"),
        F.coalesce(payload, F.lit("")).alias("body"), payload.isNotNull().alias("has_body"),
    )
