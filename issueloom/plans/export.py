"""The issue export: landed search responses (or captured pages) to the seven-column issue table.

For every ``(fetch_run, project)`` the candidates are all issue elements of its usable responses.
They are ranked newest first (creation instant descending, texts that are not tracker times last,
then key text descending, then response and position), the first ``n`` are kept, and only then
are malformed ones set aside; a rejected candidate is not replaced. ``project`` is always the
project that was asked for, never a value read from the body.

Plan shape: scan -> parse each body once -> explode -> partial top-n per task -> one shuffle on
``(fetch_run, project)`` -> final top-n -> validate -> flatten. No Python runs in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.jsonvalue import as_integer, as_string, is_object, member
from ..functions.jsonwalk import with_member_paths
from ..operators import issues as iss
from ..operators import responses as resp
from ..operators.ranking import top_n
from ..sources.tables import materialize, read_table, spread_if_narrow, use_json_rules

# The option (custom) field of the landed data whose first value is the improvement type.
DEFAULT_OPTION_FIELD = "customfield_20100"
# Issues kept per fetch run and project, as the search request's result cap.
DEFAULT_LIMIT = 50

RESPONSE_COLUMNS = ["response_id", "fetch_run", "project", "fetched_at", "body"]
EXPORT_COLUMNS = ["fetch_run", "project", "rank", "key", "status", "assignee", "created", "summary",
                  "improvement_type"]


def load_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_json_rules(spark)
    return spread_if_narrow(read_table(spark, tables_dir, "responses", RESPONSE_COLUMNS))


def load_captures_as_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_json_rules(spark)
    captures = spread_if_narrow(
        read_table(spark, tables_dir, "captures", ["capture_id", "fetch_run", "project", "captured_at", "html"])
    )
    return resp.captures_as_responses(captures)


def ranked_candidates(parsed: DataFrame, option_field: str, n: int, null_as_missing: bool = False) -> DataFrame:
    """Ranks 1..n of the candidates of every ``(fetch_run, project)`` with their rejection
    ``reason`` (NULL when accepted) and the parts needed to flatten them."""
    elements = resp.explode_elements(parsed, ["response_id", "fetch_run", "project"])
    elements = elements.select("*", *iss.ranking_columns())
    order = [
        F.col("_created_at").desc_nulls_last(), F.col("_key_text").desc_nulls_last(),
        F.col("response_id").asc(), F.col("pos").asc(),
    ]
    ranked = top_n(elements, ["fetch_run", "project"], order, n)
    return iss.with_issue_parts(ranked, option_field, null_as_missing=null_as_missing)


def export_from_parsed(parsed: DataFrame, option_field: str, n: int, null_as_missing: bool = False) -> DataFrame:
    ranked = ranked_candidates(parsed, option_field, n, null_as_missing)
    return ranked.where(F.col("reason").isNull()).select("fetch_run", F.col("rank"), *iss.flat_columns()).select(
        *EXPORT_COLUMNS
    )


def export_issues(spark: SparkSession, tables_dir: str, option_field: str = DEFAULT_OPTION_FIELD,
                  n: int = DEFAULT_LIMIT, null_as_missing: bool = False) -> DataFrame:
    """The ``n`` newest accepted issues of every fetch run and project, as the flat issue table
    with their rank among the candidates. ``null_as_missing`` keeps issues whose status or
    assignee is null (with the default text) instead of rejecting them."""
    parsed = resp.parse_responses(load_responses(spark, tables_dir))
    return export_from_parsed(parsed, option_field, n, null_as_missing)


def export_captured_issues(spark: SparkSession, tables_dir: str, option_field: str = DEFAULT_OPTION_FIELD,
                           n: int = DEFAULT_LIMIT) -> DataFrame:
    """The same export starting from browser-captured result pages. A page without a payload is
    unusable (``no_payload``) and costs only its own candidates."""
    pages = load_captures_as_responses(spark, tables_dir)
    parsed = resp.parse_responses(pages, has_body=F.col("has_body"))
    return export_from_parsed(parsed, option_field, n)


def export_rows(parsed: DataFrame, option_field: str, n: int) -> DataFrame:
    """All that an export needs to know, from one pass over the parsed bodies: for each response a row of
    facts (``is_fact``, ``usable``, ``response_reason``, ``total``, ``issue_count``), and the ranks 1..n of the
    candidates of every ``(fetch_run, project)``, prepared by ``with_issue_parts``.

    A single generator emits both kinds of row. Fact rows form one window group each, so the ``rank <= n``
    filter never drops them while elements keep their partial top-n before the shuffle."""
    def entry(pos: Column, issue: Column, text: Column) -> Column:
        return F.struct(pos.cast("int").alias("pos"), issue.alias("issue"), text.alias("issue_text"))

    fact = entry(F.lit(-1), F.lit(None).cast("variant"), F.lit(None).cast("string"))
    elements = F.transform(F.coalesce("issues_arr", F.array().cast("array<variant>")),
                           lambda x, i: entry(i, x, F.get("issue_texts", i)))
    rows = parsed.select("response_id", "fetch_run", "project", "fetched_at", "usable", F.col("reason").alias("response_reason"),
                         "total", "issue_count", F.inline(F.concat(F.array(fact), elements)))
    rows = rows.withColumn("is_fact", F.col("pos") < 0).withColumn(
        "_group", F.when(F.col("is_fact"), F.col("response_id"))).select("*", *iss.ranking_columns())
    order = [F.col("_created_at").desc_nulls_last(), F.col("_key_text").desc_nulls_last(),
             F.col("response_id").asc(), F.col("pos").asc()]
    return iss.with_issue_parts(top_n(rows, ["fetch_run", "project", "_group"], order, n), option_field)


def report_of(rows: DataFrame, n: int) -> DataFrame:
    """The run report of the rows that ``export_rows`` gives."""
    fact_usable = F.col("is_fact") & F.col("usable")
    out = rows.groupBy("fetch_run", "project").agg(
        F.count_if(F.col("is_fact")).alias("responses"),
        F.count_if(fact_usable).alias("usable"),
        F.max(F.when(fact_usable, F.col("total"))).cast("bigint").alias("reported_total"),
        F.coalesce(F.sum(F.when(fact_usable, F.col("issue_count"))), F.lit(0)).cast("bigint").alias("candidates"),
        F.count_if(~F.col("is_fact") & F.col("reason").isNull()).alias("accepted"),
    ).withColumn("ranked", F.least(F.col("candidates"), F.lit(n).cast("bigint")))
    return out.select(
        "fetch_run", "project", "responses", "usable", "reported_total", "candidates", "ranked", "accepted",
        (F.col("ranked") - F.col("accepted")).alias("rejected"),
    )


def export_run_report(spark: SparkSession, tables_dir: str, option_field: str = DEFAULT_OPTION_FIELD,
                      n: int = DEFAULT_LIMIT) -> DataFrame:
    """Per fetch run and project: responses, usable responses, the largest reported total,
    candidates, how many were ranked, accepted and rejected."""
    parsed = resp.parse_responses(load_responses(spark, tables_dir))
    return report_of(export_rows(parsed, option_field, n), n)


def export_coverage_per_run(spark: SparkSession, tables_dir: str, option_field: str = DEFAULT_OPTION_FIELD,
                            n: int = DEFAULT_LIMIT) -> DataFrame:
    """Per fetch run and project: how many issues the tracker reported, how many different ones were fetched
    and exported, and how many the export leaves out.

    Each body is parsed once, into one short row per issue; the rows that the export keeps are counted
    among them by key."""
    fact = F.struct(F.lit(-1).alias("pos"), F.lit(None).cast("variant").alias("issue"), F.lit(None).cast("string").alias("issue_text"))
    elements = F.transform(F.coalesce("issues_arr", F.array().cast("array<variant>")), lambda x, i: F.struct(
        i.cast("int").alias("pos"), x.alias("issue"), F.get("issue_texts", i).alias("issue_text")))
    parsed = resp.parse_responses(load_responses(spark, tables_dir))
    rows = parsed.select("response_id", "fetch_run", "project", F.when(F.col("usable"), F.col("total")).alias("total"),
                         F.inline(F.concat(F.array(fact), elements)))
    issues = iss.with_issue_parts(rows.select("*", *iss.ranking_columns()), option_field)
    key = {c: x for c, x in zip(iss.ISSUE_COLUMNS, iss.flat_columns(), strict=True)}["key"]
    issues = materialize(issues.select(
        "response_id", "fetch_run", "project", "total", "pos", "_created_at", "_key_text", F.col("reason").isNull().alias("accepted"),
        F.when(F.col("_is_obj"), key).alias("key")))
    order = [F.col("_created_at").desc_nulls_last(), F.col("_key_text").desc_nulls_last(), F.col("response_id").asc(), F.col("pos").asc()]
    exported = top_n(issues.where("pos >= 0"), ["fetch_run", "project"], order, n).where("accepted")
    columns = ["fetch_run", "project", "key", "total"]
    by_key = issues.select(*columns, F.lit(False).alias("exported")).unionByName(
        exported.select(*columns, F.lit(True).alias("exported"))).groupBy("fetch_run", "project", "key").agg(
        F.max("total").alias("total"), F.max("exported").alias("exported"))
    named = F.col("key") != ""
    counts = by_key.groupBy("fetch_run", "project").agg(
        F.max("total").cast("bigint").alias("reported_total"), F.count_if(named).alias("fetched_issues"),
        F.count_if(named & F.col("exported")).alias("exported_issues"))
    total = F.col("reported_total")
    return counts.select("*", (total - F.col("exported_issues")).alias("left_out"),
                         F.when(total > 0, F.col("exported_issues") / total).alias("coverage"))


def rejected_issue_reasons(spark: SparkSession, tables_dir: str, option_field: str = DEFAULT_OPTION_FIELD,
                           n: int = DEFAULT_LIMIT) -> DataFrame:
    """Why ranked candidates were lost, per project and reason (candidates beyond rank n are never
    counted)."""
    parsed = resp.parse_responses(load_responses(spark, tables_dir))
    ranked = ranked_candidates(parsed, option_field, n)
    return ranked.where(F.col("reason").isNotNull()).groupBy("project", "reason").agg(
        F.count("*").alias("rejected"), F.countDistinct("fetch_run").alias("runs")
    )


def scan_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed response parsed once: usable, reason, reported total, issue elements."""
    return resp.scan_responses(load_responses(spark, tables_dir))


def rejected_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine of unusable responses with their reason and body length."""
    return resp.rejected_responses(load_responses(spark, tables_dir))


def explode_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per issue element of every usable response, as JSON text with its position."""
    return resp.explode_issues(load_responses(spark, tables_dir))


def _elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = resp.parse_responses(load_responses(spark, tables_dir))
    return resp.explode_elements(parsed, ["response_id", "fetch_run", "project", "fetched_at"])


def select_fields(spark: SparkSession, tables_dir: str, option_field: str = DEFAULT_OPTION_FIELD) -> DataFrame:
    """Each object element narrowed to the requested fields, as the search request would."""
    return resp.select_fields(_elements(spark, tables_dir), option_field)


def flatten_issues(spark: SparkSession, tables_dir: str, option_field: str = DEFAULT_OPTION_FIELD) -> DataFrame:
    """Every accepted element, uncapped, as the seven text columns keyed by response and position."""
    return iss.flatten_issues(_elements(spark, tables_dir), option_field)


def split_invalid_issues(spark: SparkSession, tables_dir: str, option_field: str = DEFAULT_OPTION_FIELD) -> DataFrame:
    """Every malformed element with the reason it cannot be flattened."""
    _, rejected = iss.split_invalid_issues(_elements(spark, tables_dir), option_field)
    return rejected


def first_option(spark: SparkSession, tables_dir: str, option_field: str = DEFAULT_OPTION_FIELD) -> DataFrame:
    """The first option value of the option field of each element that has an object ``fields``."""
    return iss.first_option(_elements(spark, tables_dir), option_field)


def extract_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON payload of every captured result page."""
    captures = read_table(spark, tables_dir, "captures", ["capture_id", "fetch_run", "project", "html"])
    return resp.extract_payload(captures)


def _result_pages(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The responses that are pages of a search: usable, with an issues array, a start and a page size."""
    parsed = resp.parse_responses(load_responses(spark, tables_dir))
    return parsed.where(F.col("usable") & F.col("issues_arr").isNotNull()).select(
        "fetch_run", "project", *columns,
        as_integer(member("doc", "startAt")).alias("start_at"),
        as_integer(member("doc", "maxResults")).alias("max_results"),
    ).where(F.col("start_at").isNotNull() & F.col("max_results").isNotNull())


def assemble_paged_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch run and project: how its pages fit together (page step, pages present, pages
    missing below the last one, pages fetched twice) and how many distinct issues they hold.

    One pass: a generator emits one row per page (its startAt and maxResults) and one row per
    string issue key of the page, and a single aggregation reads both kinds of row."""
    pages = _result_pages(spark, tables_dir, "issues_arr")
    page_row = F.struct(F.lit(True).alias("_page"), F.lit(None).cast("string").alias("key"))
    key_rows = F.transform("issues_arr", lambda x: F.struct(F.lit(False).alias("_page"),
                                                            as_string(member(x, "key")).alias("key")))
    rows = pages.select("fetch_run", "project", "start_at", "max_results",
                        F.inline(F.concat(F.array(page_row), key_rows)))
    page = F.col("_page")
    per_set = rows.groupBy("fetch_run", "project").agg(
        F.min(F.when(page, F.col("max_results"))).alias("step"),
        F.count_if(page).alias("_n"),
        F.countDistinct(F.when(page, F.col("start_at"))).alias("pages"),
        F.max(F.when(page, F.col("start_at"))).alias("max_start_at"),
        F.collect_set(F.when(page, F.col("start_at"))).alias("_starts"),
        F.countDistinct(F.when(~page, F.col("key"))).alias("issues"),
    )
    step, last = F.col("step"), F.col("max_start_at")
    on_grid = F.size(F.filter("_starts", lambda v: (v >= 0) & (v <= last) & (F.try_mod(v, step) == 0)))
    slots = F.when(step > 0, F.floor(last / step) + 1)
    out = per_set.withColumn("missing_pages", F.greatest(slots - on_grid, F.lit(0)))
    return out.select(
        "fetch_run", "project", step.cast("int").alias("step"), F.col("pages").cast("int"),
        last.cast("int").alias("max_start_at"), F.col("missing_pages").cast("int"),
        (F.col("_n") - F.col("pages")).cast("int").alias("repeated_pages"),
        F.col("issues").cast("bigint").alias("issues"),
        F.coalesce(F.col("missing_pages") == 0, F.lit(False)).alias("complete"),
    )


def response_field_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project and member path (objects and arrays entered, '[]' for an array step): how
    many issue elements carry the path and when it was first fetched."""
    parsed = resp.parse_responses(load_responses(spark, tables_dir))
    elements = resp.explode_elements(parsed, ["project", "fetched_at"]).where(is_object("issue"))
    with_paths = with_member_paths(elements, "issue", "_paths")
    # Outer explode: no size filter is inferred on the walk result ahead of the step completing it.
    rows = with_paths.select("project", "fetched_at", F.explode_outer("_paths").alias("path")).where(
        F.col("path").isNotNull()
    )
    return rows.groupBy("project", "path").agg(F.count("*").alias("issues"), F.min("fetched_at").alias("first_seen"))


# Request parameters of the export's search, in the order they are sent.
SEARCH_ENDPOINT = "/rest/api/2/search"
SEARCH_FIELDS = ("key", "summary", "status", "assignee", "created")
DEFAULT_BASE_URL = "https://tracker.example"


def form_encode(text):
    """``application/x-www-form-urlencoded`` text: A-Z a-z 0-9 and ``_ . - ~`` kept, space as
    '+', every other UTF-8 byte as %XX. Spark's ``url_encode`` keeps '*' and encodes '~', so
    those two are adjusted."""
    return F.replace(F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def search_urls(projects: DataFrame, base_url: str = DEFAULT_BASE_URL, option_field: str = DEFAULT_OPTION_FIELD,
                n: int = DEFAULT_LIMIT) -> DataFrame:
    """The search request URL of every listed project: newest first, the export's fields and the
    result cap. Nothing is fetched."""
    url = search_url(F.col("project_key"), F.lit(n), base_url, option_field)
    return projects.where(F.col("list_pos").isNotNull()).select("project_key", "list_pos", url.alias("url"))


def search_url(project: Column, max_results: Column, base_url: str = DEFAULT_BASE_URL,
               option_field: str = DEFAULT_OPTION_FIELD) -> Column:
    """The URL of a search for the newest ``max_results`` issues of ``project``."""
    fields = ",".join(SEARCH_FIELDS + (option_field,))
    jql = F.concat(F.lit("project="), project, F.lit(" ORDER BY created DESC"))
    return F.concat(
        F.lit(base_url + SEARCH_ENDPOINT + "?jql="), form_encode(jql),
        F.lit("&fields="), form_encode(F.lit(fields)), F.lit("&maxResults="), max_results.cast("string"),
    )


def missing_page_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The requests that would complete the latest fetch of each project: one for every page that should
    begin below the total that the tracker reported, and that hasn't been fetched."""
    pages = _result_pages(spark, tables_dir, "fetched_at", "total")
    fetched = pages.groupBy("project", "fetch_run").agg(
        F.max("fetched_at").alias("fetched_at"), F.min("max_results").alias("step"), F.max("total").alias("total"),
        F.collect_set("start_at").alias("starts"))
    latest = fetched.groupBy("project").agg(F.max(F.struct("fetched_at", "fetch_run", "step", "total", "starts")).alias("f"))
    expected = F.when((F.col("f.step") > 0) & (F.col("f.total") > 0), F.sequence(F.lit(0).cast("bigint"), F.col("f.total") - 1, F.col("f.step")))
    missing = latest.select("f.fetch_run", "project", "f.step", F.explode(F.array_except(expected, "f.starts")).alias("start_at"))
    url = F.concat(search_url(F.col("project"), F.col("step")), F.lit("&startAt="), F.col("start_at").cast("string"))
    return missing.select("fetch_run", "project", "start_at", url.alias("url"))


def build_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search request of each project on the configured export list."""
    projects = read_table(spark, tables_dir, "projects", ["project_key", "list_pos"])
    return search_urls(projects)


def concat_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accumulated export log and a fresh export from landed responses as one issue table,
    with the run and origin of every row; nothing is deduplicated."""
    log = read_table(spark, tables_dir, "exported_issues").select(
        *iss.ISSUE_COLUMNS, F.col("export_run").alias("run"), F.lit("exported_issues").alias("origin")
    )
    fresh = export_issues(spark, tables_dir).select(
        *iss.ISSUE_COLUMNS, F.col("fetch_run").alias("run"), F.lit("responses").alias("origin")
    )
    return log.unionByName(fresh)


# SQL statement of the result (DuckDB): the search request of every listed project.
BUILD_SEARCH_REQUESTS_SQL = """
SELECT project_key, list_pos,
       'https://tracker.example/rest/api/2/search?jql='
       || replace(url_encode('project=' || project_key || ' ORDER BY created DESC'), '%20', '+')
       || '&fields=' || url_encode('key,summary,status,assignee,created,customfield_20100')
       || '&maxResults=50' AS url
FROM projects WHERE list_pos IS NOT NULL
"""
