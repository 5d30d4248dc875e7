"""Analyses of the append-only export log (``exported_issues``).

The log holds every batch every export run appended: the same key appears in many runs, some
batches were appended twice, and texts are kept exactly as written. Most reports start from the
*current state*: the newest row of every key. It is computed with one aggregation whose ``max`` of
an ordered struct is combined map-side, so a key repeated in a large share of the rows does not
overload a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timefmt import iso_week_monday, time_text_instant, time_text_offset, utc_date
from ..operators.issues import ISSUE_COLUMNS, ISSUE_CSV_HEADER
from ..operators.ranking import latest_per_project as rank_latest
from ..operators.ranking import order_newest as order_rows
from ..operators.sizing import broadcast_if_small
from ..sources.sinks import new_scratch_path, read_csv, write_csv
from ..sources.tables import read_table

LOG_COLUMNS = ["export_run", "exported_at", "project", "key", "status", "assignee", "created", "summary",
               "improvement_type"]
TEXT_COLUMNS = ["project", "status", "assignee", "created", "summary", "improvement_type"]
# Statuses of unfinished work, and of finished work, as the tracker names them.
OPEN_STATUSES = ("Open", "In Progress", "In Review", "Blocked", "Reopened")
DONE_STATUSES = ("Resolved", "Closed", "Won't Fix")
# Improvement categories reported separately by the share report.
CATEGORY_PERF, CATEGORY_QUAL, CATEGORY_OTHERS = "PERF", "QUAL", "Others"


def load_log(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, tables_dir, "exported_issues", columns or LOG_COLUMNS)


def current_state(log: DataFrame) -> DataFrame:
    """One row per key: the row with the latest ``exported_at``, then the greatest ``export_run``,
    then the greatest remaining texts (NULL lowest), plus first/last export time and runs."""
    newest = F.max(F.struct("exported_at", "export_run", *TEXT_COLUMNS)).alias("_row")
    agg = log.groupBy("key").agg(
        newest,
        F.min("exported_at").alias("first_exported_at"),
        F.max("exported_at").alias("last_exported_at"),
        F.countDistinct("export_run").alias("runs"),
    )
    return agg.select("key", *[F.col(f"_row.{c}").alias(c) for c in TEXT_COLUMNS],
                      "first_exported_at", "last_exported_at", "runs")


def latest_issue_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest known row of every issue key."""
    return current_state(load_log(spark, tables_dir))


def dedupe_exported_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export log without exact repeats (all nine columns equal, NULL equal to NULL)."""
    return load_log(spark, tables_dir).distinct()


def doubled_appends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export runs whose batch holds exact repeats, with rows, distinct rows and the excess."""
    per_row = load_log(spark, tables_dir).groupBy(*LOG_COLUMNS).count()
    runs = per_row.groupBy("export_run").agg(
        F.sum("count").alias("rows"), F.count("*").alias("distinct_rows")
    )
    return runs.where(F.col("rows") > F.col("distinct_rows")).select(
        "export_run", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated")
    )


def status_counts_per_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current issues per project and exact status text."""
    state = current_state(load_log(spark, tables_dir))
    return state.groupBy("project", "status").agg(F.count("*").alias("issues"))


def assignee_open_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unfinished issues per project and assignee, with the oldest creation instant."""
    state = current_state(load_log(spark, tables_dir))
    return state.where(F.col("status").isin(*OPEN_STATUSES)).groupBy("project", "assignee").agg(
        F.count("*").alias("open_issues"), F.min(time_text_instant("created")).alias("oldest_created")
    )


def improvement_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each project's current issues split over the improvement categories."""
    state = current_state(load_log(spark, tables_dir))
    t = F.col("improvement_type")
    agg = state.groupBy("project").agg(
        F.count("*").alias("issues"),
        F.count_if(t == CATEGORY_PERF).alias("perf"),
        F.count_if(t == CATEGORY_QUAL).alias("qual"),
        F.count_if(t == CATEGORY_OTHERS).alias("others"),
    )
    return agg.select(
        "project", "issues", "perf", "qual", "others",
        (F.col("issues") - F.col("perf") - F.col("qual") - F.col("others")).alias("other_values"),
        (F.col("perf") / F.col("issues")).cast("double").alias("perf_share"),
    )


def weekly_created_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current issues per project and ISO week (Monday, UTC) of their creation instant."""
    state = current_state(load_log(spark, tables_dir))
    instant = time_text_instant("created")
    return state.where(instant.isNotNull()).groupBy(
        "project", iso_week_monday(utc_date(instant)).alias("week_start")
    ).agg(F.count("*").alias("created_issues"))


def resolution_from_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: the first export time showing it finished, minus its creation instant, in hours."""
    log = load_log(spark, tables_dir, ["key", "project", "status", "created", "exported_at"])
    done = log.where(F.col("status").isin(*DONE_STATUSES)).groupBy("key", "exported_at").agg(
        F.max("project").alias("project")
    ).groupBy("key").agg(F.min(F.struct("exported_at", "project")).alias("_first"))
    created = log.select("key", time_text_instant("created").alias("_inst")).where(
        F.col("_inst").isNotNull()
    ).groupBy("key").agg(F.max("_inst").alias("created_at"))
    joined = done.join(created, "key")
    return joined.select(
        "key", F.col("_first.project").alias("project"), "created_at",
        F.col("_first.exported_at").alias("first_done_at"),
    ).withColumn(
        "hours", (F.unix_micros("first_done_at") - F.unix_micros("created_at")) / F.lit(3_600_000_000.0)
    )


def _per_key_run(log: DataFrame) -> DataFrame:
    return log.groupBy("key", "export_run").agg(
        F.max("status").alias("status"), F.max("project").alias("project")
    )


def run_over_run_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every status change of a key between consecutive runs that saw it."""
    runs = _per_key_run(load_log(spark, tables_dir, ["key", "export_run", "status", "project"]))
    w = Window.partitionBy("key").orderBy("export_run")
    pairs = runs.select(
        "key", "project", F.lag("export_run").over(w).alias("from_run"), F.col("export_run").alias("to_run"),
        F.lag("status").over(w).alias("from_status"), F.col("status").alias("to_status"),
    )
    return pairs.where(F.col("from_run").isNotNull() & ~F.col("from_status").eqNullSafe(F.col("to_status")))


def new_keys_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: rows, distinct keys, keys first seen in it, projects and export time span.

    The log is reduced once to one row per (run, key, project); the per-run figures and each
    key's first run are both computed from that reduced table."""
    log = load_log(spark, tables_dir, ["export_run", "exported_at", "project", "key"])
    per_key = log.groupBy("export_run", "key", "project").agg(
        F.count("*").alias("_rows"), F.min("exported_at").alias("_from"), F.max("exported_at").alias("_to"))
    first_run = F.min("export_run").over(Window.partitionBy("key"))
    marked = per_key.withColumn("_first", F.col("export_run") == first_run)
    return marked.groupBy("export_run").agg(
        F.sum("_rows").cast("bigint").alias("rows"), F.countDistinct("key").alias("keys"),
        F.countDistinct(F.when(F.col("_first"), F.col("key"))).alias("new_keys"),
        F.countDistinct("project").alias("projects"),
        F.min("_from").alias("exported_from"), F.max("_to").alias("exported_to"),
    )


def dropped_from_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project and run after its first: keys that left and keys that entered since the
    previous run of that project.

    Runs of a project are numbered 1..m; a key's runs form a list of those numbers. A key present
    at run i and not at i+1 is dropped at i+1; present at i and not at i-1 is added at i. This
    needs one window per (project, key) and no join between runs' key sets.
    """
    keys = load_log(spark, tables_dir, ["project", "export_run", "key"]).distinct()
    run_w = Window.partitionBy("project").orderBy("export_run")
    runs = keys.select("project", "export_run").distinct().select(
        "project", "export_run", F.row_number().over(run_w).alias("idx"),
        F.lag("export_run").over(run_w).alias("prev_run"), F.count("*").over(Window.partitionBy("project")).alias("m"),
    )
    k = keys.join(runs, ["project", "export_run"])
    kw = Window.partitionBy("project", "key").orderBy("idx")
    k = k.select("project", "idx", "m", F.lead("idx").over(kw).alias("next_idx"), F.lag("idx").over(kw).alias("prev_idx"))
    dropped = k.where((F.col("idx") < F.col("m")) & ~F.coalesce(F.col("next_idx") == F.col("idx") + 1, F.lit(False))).groupBy(
        "project", (F.col("idx") + 1).alias("idx")
    ).agg(F.count("*").alias("dropped"))
    added = k.where((F.col("idx") > 1) & ~F.coalesce(F.col("prev_idx") == F.col("idx") - 1, F.lit(False))).groupBy(
        "project", "idx"
    ).agg(F.count("*").alias("added"))
    later = runs.where(F.col("idx") > 1)
    out = later.join(dropped, ["project", "idx"], "left").join(added, ["project", "idx"], "left")
    return out.select(
        "project", "export_run", "prev_run",
        F.coalesce("dropped", F.lit(0)).cast("bigint").alias("dropped"),
        F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
    )


def created_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project: rows, unreadable creation times, defaults, empties and the offsets in use."""
    log = load_log(spark, tables_dir, ["project", "created"])
    c = F.col("created")
    return log.groupBy("project").agg(
        F.count("*").alias("rows"),
        F.count_if(time_text_instant(c).isNull()).alias("unparseable"),
        F.count_if(c == F.lit("No Created Date")).alias("defaults"),
        F.count_if(c == F.lit("")).alias("empties"),
        F.array_sort(F.collect_set(time_text_offset(c))).alias("offsets"),
    )


def key_prefix(key: Column) -> Column:
    """The text before the last '-' of an issue key, or the whole key without '-'."""
    last_part = F.substring_index(key, "-", -1)
    return F.when(key.contains("-"), key.substr(F.lit(1), F.length(key) - F.length(last_part) - F.lit(1))).otherwise(key)


def key_project_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose key carries another project's prefix (moved issues), per project and key."""
    log = load_log(spark, tables_dir, ["project", "key", "export_run"])
    prefixed = log.withColumn("key_prefix", key_prefix(F.col("key")))
    return prefixed.where(F.col("key_prefix") != F.col("project")).groupBy("project", "key", "key_prefix").agg(
        F.count("*").alias("rows"), F.countDistinct("export_run").alias("runs")
    )


def issue_number_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project: the span of issue numbers in keys of the form <project>-<digits> and how many
    numbers in it were never exported."""
    log = load_log(spark, tables_dir, ["project", "key"])
    prefix = F.concat(F.col("project"), F.lit("-"))
    rest = F.substring(F.col("key"), F.length(prefix) + 1, 1 << 30)
    numbered = log.where(F.col("key").startswith(prefix) & rest.rlike(r"^[0-9]+\z")).select(
        "project", rest.try_cast("decimal(38,0)").alias("number")
    )
    agg = numbered.groupBy("project").agg(
        F.min("number").alias("min_number"), F.max("number").alias("max_number"),
        F.countDistinct("number").alias("distinct_numbers"),
    )
    return agg.select(
        "project", F.col("min_number").try_cast("bigint").alias("min_number"),
        F.col("max_number").try_cast("bigint").alias("max_number"), "distinct_numbers",
        (F.col("max_number") - F.col("min_number") + 1 - F.col("distinct_numbers")).try_cast("bigint").alias("missing"),
    )


def project_activity_rank(spark: SparkSession, tables_dir: str, days: int = 90, top: int = 10) -> DataFrame:
    """The ``top`` projects that created the most current issues in the last ``days`` days of the
    data (the window ends at the latest creation instant of the whole table)."""
    state = current_state(load_log(spark, tables_dir)).select(
        "project", time_text_instant("created").alias("_inst")
    ).where(F.col("_inst").isNotNull())
    end = state.select(F.max("_inst")).scalar()
    recent = state.where((F.col("_inst") > end - F.expr(f"INTERVAL {int(days)} DAYS")) & (F.col("_inst") <= end))
    counts = recent.groupBy("project").agg(F.count("*").alias("issues"))
    best = counts.orderBy(F.col("issues").desc(), F.col("project").asc()).limit(top)
    w = Window.orderBy(F.col("issues").desc(), F.col("project").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "project", "issues")


def status_mix_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, project and exact status: distinct keys and rows."""
    log = load_log(spark, tables_dir, ["export_run", "project", "status", "key"])
    return log.groupBy("export_run", "project", "status").agg(
        F.countDistinct("key").alias("issues"), F.count("*").alias("rows")
    )


# Leading and trailing white space: the characters Python's str.strip() removes, as a Java class.
_SPACE_CLASS = (
    "\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000"
)
_EDGE_SPACE = f"^[{_SPACE_CLASS}]+|[{_SPACE_CLASS}]+$"


def repeated_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary texts (trimmed) shared by at least two different keys."""
    log = load_log(spark, tables_dir, ["summary", "key", "project"])
    trimmed = F.regexp_replace(F.col("summary"), _EDGE_SPACE, "")
    rows = log.select(trimmed.alias("summary"), "key", "project").where(
        F.col("summary").isNotNull() & ~F.col("summary").isin("", "No Summary")
    )
    agg = rows.groupBy("summary").agg(
        F.countDistinct("key").alias("keys"), F.countDistinct("project").alias("projects"),
        F.count("*").alias("rows"),
    )
    return agg.where(F.col("keys") >= 2)


def latest_per_project(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The ``n`` newest current issues of each project."""
    return rank_latest(current_state(load_log(spark, tables_dir)), n)


def load_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "projects", ["project_key", "list_pos"])


def order_newest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All log rows with their position in export order."""
    return order_rows(load_log(spark, tables_dir), load_projects(spark, tables_dir))


def filter_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows of the projects on the configured export list (exact, case-sensitive)."""
    listed = load_projects(spark, tables_dir).where(F.col("list_pos").isNotNull()).select(
        F.col("project_key").alias("project")
    ).distinct()
    return load_log(spark, tables_dir).join(broadcast_if_small(listed), "project", "left_semi").select(*LOG_COLUMNS)


def append_issue_csv(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the seven issue columns of the export log as CSV in the export's dialect (header
    ``Project,Key,...,Improvement Type``) and read the written table back. The write runs now;
    the returned DataFrame reads the files. Without ``output_dir`` a fresh folder under the
    session's shared scratch root is used."""
    path = output_dir or new_scratch_path(spark, "issue-csv")
    write_csv(load_log(spark, tables_dir).select(*ISSUE_COLUMNS), path, list(ISSUE_CSV_HEADER), mode="append")
    return read_csv(spark, path, list(ISSUE_COLUMNS), list(ISSUE_CSV_HEADER))


# ---------------------------------------------------------------------------------------------
# SQL statements of the results (DuckDB, tables registered as views under their names). Each
# statement restates its job's result independently, for tests that compare the two.

# Instant of a tracker time text (NULL for other shapes and impossible dates), as a SQL fragment.
TIME_TEXT_INSTANT_SQL = (
    r"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}"
    r"\.[0-9]{{3}}[+-][0-9]{{4}}') THEN try_strptime({x}, '%Y-%m-%dT%H:%M:%S.%g%z') END)"
)


def _inst(x: str) -> str:
    return TIME_TEXT_INSTANT_SQL.format(x=x)


CURRENT_STATE_CTE_SQL = """
state AS (
  SELECT key, project, status, assignee, created, summary, improvement_type,
         first_exported_at, last_exported_at, runs
  FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY exported_at DESC, export_run DESC,
             project DESC NULLS LAST, status DESC NULLS LAST, assignee DESC NULLS LAST,
             created DESC NULLS LAST, summary DESC NULLS LAST, improvement_type DESC NULLS LAST) AS rn,
           min(exported_at) OVER (PARTITION BY key) AS first_exported_at,
           max(exported_at) OVER (PARTITION BY key) AS last_exported_at
    FROM exported_issues) r
  JOIN (SELECT key, count(DISTINCT export_run) AS runs FROM exported_issues GROUP BY key) k USING (key)
  WHERE rn = 1)
"""

LATEST_ISSUE_STATE_SQL = "WITH" + CURRENT_STATE_CTE_SQL + "SELECT * FROM state"

DEDUPE_EXPORTED_ISSUES_SQL = "SELECT DISTINCT * FROM exported_issues"

DOUBLED_APPENDS_SQL = """
WITH g AS (
  SELECT export_run, exported_at, project, key, status, assignee, created, summary, improvement_type,
         count(*) AS c
  FROM exported_issues GROUP BY ALL)
SELECT export_run, sum(c)::BIGINT AS rows, count(*) AS distinct_rows, (sum(c) - count(*))::BIGINT AS repeated
FROM g GROUP BY export_run HAVING sum(c) > count(*)
"""

STATUS_COUNTS_PER_PROJECT_SQL = "WITH" + CURRENT_STATE_CTE_SQL + """
SELECT project, status, count(*) AS issues FROM state GROUP BY project, status
"""

ASSIGNEE_OPEN_LOAD_SQL = "WITH" + CURRENT_STATE_CTE_SQL + f"""
SELECT project, assignee, count(*) AS open_issues, min({_inst('created')}) AS oldest_created
FROM state WHERE status IN ('Open', 'In Progress', 'In Review', 'Blocked', 'Reopened')
GROUP BY project, assignee
"""

IMPROVEMENT_TYPE_SHARE_SQL = "WITH" + CURRENT_STATE_CTE_SQL + """
SELECT project, count(*) AS issues,
       count(*) FILTER (WHERE improvement_type = 'PERF') AS perf,
       count(*) FILTER (WHERE improvement_type = 'QUAL') AS qual,
       count(*) FILTER (WHERE improvement_type = 'Others') AS others,
       count(*) FILTER (WHERE improvement_type IS NULL OR improvement_type NOT IN ('PERF', 'QUAL', 'Others'))
         AS other_values,
       (count(*) FILTER (WHERE improvement_type = 'PERF'))::DOUBLE / count(*) AS perf_share
FROM state GROUP BY project
"""

WEEKLY_CREATED_COUNTS_SQL = "WITH" + CURRENT_STATE_CTE_SQL + f"""
, t AS (SELECT project, {_inst('created')} AS inst FROM state)
SELECT project, CAST(date_trunc('week', CAST(timezone('UTC', inst) AS DATE)) AS DATE) AS week_start,
       count(*) AS created_issues
FROM t WHERE inst IS NOT NULL GROUP BY ALL
"""

RESOLUTION_FROM_EXPORTS_SQL = f"""
WITH done AS (
  SELECT key, exported_at, max(project) AS p FROM exported_issues
  WHERE status IN ('Resolved', 'Closed', 'Won''t Fix') GROUP BY key, exported_at),
first AS (SELECT key, arg_min(p, exported_at) AS project, min(exported_at) AS first_done_at FROM done GROUP BY key),
cr AS (SELECT key, max({_inst('created')}) AS created_at FROM exported_issues GROUP BY key)
SELECT f.key, f.project, cr.created_at, f.first_done_at,
       (epoch_us(f.first_done_at) - epoch_us(cr.created_at)) / 3600000000.0 AS hours
FROM first f JOIN cr USING (key) WHERE cr.created_at IS NOT NULL
"""

RUN_OVER_RUN_STATUS_CHANGES_SQL = """
WITH kr AS (SELECT key, export_run, max(status) AS status, max(project) AS project
            FROM exported_issues GROUP BY key, export_run),
l AS (SELECT key, project, lag(export_run) OVER w AS from_run, export_run AS to_run,
             lag(status) OVER w AS from_status, status AS to_status
      FROM kr WINDOW w AS (PARTITION BY key ORDER BY export_run))
SELECT * FROM l WHERE from_run IS NOT NULL AND from_status IS DISTINCT FROM to_status
"""

NEW_KEYS_PER_RUN_SQL = """
WITH firsts AS (SELECT key, min(export_run) AS export_run FROM exported_issues GROUP BY key),
nk AS (SELECT export_run, count(*) AS new_keys FROM firsts GROUP BY export_run)
SELECT e.export_run, count(*) AS rows, count(DISTINCT key) AS keys, coalesce(any_value(nk.new_keys), 0) AS new_keys,
       count(DISTINCT project) AS projects, min(exported_at) AS exported_from, max(exported_at) AS exported_to
FROM exported_issues e LEFT JOIN nk USING (export_run) GROUP BY e.export_run
"""

DROPPED_FROM_WINDOW_SQL = """
WITH kr AS (SELECT DISTINCT project, export_run, key FROM exported_issues),
runs AS (SELECT DISTINCT project, export_run FROM exported_issues),
pr AS (SELECT project, export_run, lag(export_run) OVER (PARTITION BY project ORDER BY export_run) AS prev_run
       FROM runs)
SELECT pr.project, pr.export_run, pr.prev_run,
  (SELECT count(*) FROM kr a WHERE a.project = pr.project AND a.export_run = pr.prev_run AND NOT EXISTS (
     SELECT 1 FROM kr b WHERE b.project = pr.project AND b.export_run = pr.export_run AND b.key = a.key)) AS dropped,
  (SELECT count(*) FROM kr b WHERE b.project = pr.project AND b.export_run = pr.export_run AND NOT EXISTS (
     SELECT 1 FROM kr a WHERE a.project = pr.project AND a.export_run = pr.prev_run AND a.key = b.key)) AS added
FROM pr WHERE pr.prev_run IS NOT NULL
"""

CREATED_PARSE_AUDIT_SQL = f"""
SELECT project, count(*) AS rows,
       count(*) FILTER (WHERE {_inst('created')} IS NULL) AS unparseable,
       count(*) FILTER (WHERE created = 'No Created Date') AS defaults,
       count(*) FILTER (WHERE created = '') AS empties,
       coalesce(list_sort(list(DISTINCT right(created, 5)) FILTER (WHERE {_inst('created')} IS NOT NULL)), [])
         AS offsets
FROM exported_issues GROUP BY project
"""

KEY_PROJECT_MISMATCH_SQL = """
WITH k AS (SELECT project, key, export_run,
                  CASE WHEN strpos(key, '-') > 0 THEN regexp_extract(key, '(?s)^(.*)-[^-]*$', 1) ELSE key END AS key_prefix
           FROM exported_issues)
SELECT project, key, key_prefix, count(*) AS rows, count(DISTINCT export_run) AS runs
FROM k WHERE key_prefix <> project GROUP BY project, key, key_prefix
"""

ISSUE_NUMBER_GAPS_SQL = """
WITH n AS (SELECT project, CAST(substr(key, length(project) + 2) AS HUGEINT) AS number FROM exported_issues
           WHERE starts_with(key, project || '-') AND regexp_full_match(substr(key, length(project) + 2), '[0-9]+'))
SELECT project, min(number)::BIGINT AS min_number, max(number)::BIGINT AS max_number,
       count(DISTINCT number) AS distinct_numbers,
       (max(number) - min(number) + 1 - count(DISTINCT number))::BIGINT AS missing
FROM n GROUP BY project
"""

PROJECT_ACTIVITY_RANK_SQL = "WITH" + CURRENT_STATE_CTE_SQL + f"""
, t AS (SELECT project, {_inst('created')} AS inst FROM state),
e AS (SELECT max(inst) AS end_at FROM t),
c AS (SELECT project, count(*) AS issues FROM t, e
      WHERE inst > end_at - INTERVAL 90 DAY AND inst <= end_at GROUP BY project)
SELECT CAST(row_number() OVER (ORDER BY issues DESC, project ASC) AS INTEGER) AS rank, project, issues
FROM c ORDER BY issues DESC, project ASC LIMIT 10
"""

STATUS_MIX_PER_RUN_SQL = """
SELECT export_run, project, status, count(DISTINCT key) AS issues, count(*) AS rows
FROM exported_issues GROUP BY export_run, project, status
"""

# White space trimmed from summaries: the characters Python's str.strip() removes.
SUMMARY_EDGE_SPACE_CLASS = (
    "\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}"
    "\\x{3000}"
)

REPEATED_SUMMARIES_SQL = f"""
WITH t AS (SELECT regexp_replace(summary, '^[{SUMMARY_EDGE_SPACE_CLASS}]+|[{SUMMARY_EDGE_SPACE_CLASS}]+$', '', 'g')
                  AS summary, key, project
           FROM exported_issues WHERE summary IS NOT NULL)
SELECT summary, count(DISTINCT key) AS keys, count(DISTINCT project) AS projects, count(*) AS rows
FROM t WHERE summary NOT IN ('', 'No Summary') GROUP BY summary HAVING count(DISTINCT key) >= 2
"""

LATEST_PER_PROJECT_SQL = "WITH" + CURRENT_STATE_CTE_SQL + f"""
, r AS (SELECT project, key, created, status,
               row_number() OVER (PARTITION BY project ORDER BY {_inst('created')} DESC NULLS LAST, key DESC) AS rank
        FROM state)
SELECT project, CAST(rank AS INTEGER) AS rank, key, created, status FROM r WHERE rank <= 50
"""

ORDER_NEWEST_SQL = f"""
WITH lp AS (SELECT project_key, min(list_pos) AS list_pos FROM projects WHERE list_pos IS NOT NULL GROUP BY 1)
SELECT row_number() OVER (ORDER BY lp.list_pos ASC NULLS LAST, e.project ASC NULLS LAST,
         {_inst('e.created')} DESC NULLS LAST, e.key DESC NULLS LAST, e.export_run ASC NULLS FIRST,
         e.exported_at ASC NULLS FIRST, e.status ASC NULLS FIRST, e.assignee ASC NULLS FIRST,
         e.summary ASC NULLS FIRST, e.improvement_type ASC NULLS FIRST) AS position,
       e.export_run, e.exported_at, e.project, e.key, e.status, e.assignee, e.created, e.summary, e.improvement_type
FROM exported_issues e LEFT JOIN lp ON lp.project_key = e.project
"""

FILTER_PROJECTS_SQL = """
SELECT * FROM exported_issues WHERE project IN (SELECT project_key FROM projects WHERE list_pos IS NOT NULL)
"""
