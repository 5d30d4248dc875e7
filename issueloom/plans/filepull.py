"""Remote config directories: loading them once, tracking what changed, and inventories.

``remote_files`` holds repeated listings of remote directories, each entry with its bytes. Each
directory has one destination. The current rule loads a directory from its first listing and
skips it afterwards because the destination exists; the older rule skips only a destination that
holds data, so a listing that loaded nothing is retried by the next one.

Content is compared by SHA-256 digest plus length when files are joined or grouped, so only 40
bytes per file cross the shuffle instead of the file itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.sizing import broadcast_if_small
from ..sources.tables import read_table

KIND_FILE = "file"
KIND_DIR = "dir"
PULL_COLUMNS = ["remote_dir", "listing_id", "file_name", "length", "content"]


def load_entries(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, tables_dir, "remote_files", columns)


def file_entries(entries: DataFrame) -> DataFrame:
    """Entries of kind 'file' with their byte length. Directories are not descended into."""
    return entries.where(F.col("kind") == KIND_FILE).withColumn("length", F.octet_length("content").cast("bigint"))


def ingest_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed file of every listing with its name, length and bytes (empty files and names
    starting with '_' or '.' included)."""
    files = file_entries(load_entries(spark, tables_dir))
    return files.select("entry_id", "listing_id", "remote_dir", "file_name", "length", "content")


def _listing_order() -> list:
    return [F.col("listed_at"), F.col("listing_id")]


def first_listing_files(entries: DataFrame, require_files: bool) -> DataFrame:
    """Files of the listing that takes each directory's destination: its first listing, or with
    ``require_files`` its first listing that has at least one file."""
    listings = entries if not require_files else entries.where(F.col("kind") == KIND_FILE)
    first = listings.groupBy("remote_dir").agg(
        F.min(F.struct("listed_at", "listing_id")).getField("listing_id").alias("listing_id")
    )
    # One row per directory: broadcast, so that the files' bytes need no shuffle.
    return file_entries(entries).join(broadcast_if_small(first), ["remote_dir", "listing_id"], "left_semi").select(
        *PULL_COLUMNS)


def pull_remote_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each directory loaded from its first listing; later listings find the destination present."""
    return first_listing_files(load_entries(spark, tables_dir), require_files=False)


def pull_remote_files_retry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each directory loaded from its first listing that holds at least one file."""
    return first_listing_files(load_entries(spark, tables_dir), require_files=True)


def incremental_file_pull(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What changed between consecutive listings of each directory: files added (all files of a
    first listing), changed (new modified_at or content) and removed.

    Listings of a directory are numbered 1..m in listing order (a small table, one row per
    listing). Each file name's occurrences are then ordered by that number in one window: an
    occurrence whose predecessor is not in the previous listing was added; one whose
    predecessor is, but differs, changed; one without a successor in the next listing was
    removed there. The file bytes are read and hashed once."""
    entries = load_entries(spark, tables_dir, ["remote_dir", "listing_id", "listed_at", "file_name", "kind",
                                              "modified_at", "content"])
    lw = Window.partitionBy("remote_dir").orderBy(*_listing_order())
    listings = entries.select("remote_dir", "listing_id", "listed_at").distinct().select(
        "remote_dir", "listing_id", F.row_number().over(lw).alias("idx"),
        F.lead("listing_id").over(lw).alias("next_listing_id"),
    )
    files = file_entries(entries).select(
        "remote_dir", "listing_id", "file_name", "modified_at", "length", F.sha2("content", 256).alias("digest")
    ).join(listings, ["remote_dir", "listing_id"])
    fw = Window.partitionBy("remote_dir", "file_name").orderBy("idx")
    seq = files.select(
        "*",
        F.lag("idx").over(fw).alias("_pi"), F.lag("modified_at").over(fw).alias("_pm"),
        F.lag("length").over(fw).alias("_pl"), F.lag("digest").over(fw).alias("_pd"),
        F.lead("idx").over(fw).alias("_ni"),
    )
    follows = F.coalesce(F.col("_pi") == F.col("idx") - 1, F.lit(False))
    same = (F.col("_pm").eqNullSafe(F.col("modified_at")) & F.col("_pl").eqNullSafe(F.col("length"))
            & F.col("_pd").eqNullSafe(F.col("digest")))
    change = F.when(~follows, F.lit("added")).when(~same, F.lit("changed"))
    added_changed = seq.select("listing_id", "remote_dir", "file_name", change.alias("change"), "length").where(
        F.col("change").isNotNull())
    gone_next = F.col("next_listing_id").isNotNull() & ~F.coalesce(F.col("_ni") == F.col("idx") + 1, F.lit(False))
    removed = seq.where(gone_next).select(
        F.col("next_listing_id").alias("listing_id"), "remote_dir", "file_name", F.lit("removed").alias("change"),
        F.lit(None).cast("bigint").alias("length"),
    )
    return added_changed.unionByName(removed)


def duplicate_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of two or more files with byte-identical, non-empty content in the latest listing of
    each directory."""
    entries = load_entries(spark, tables_dir, ["remote_dir", "listing_id", "listed_at", "file_name", "kind",
                                              "content"])
    latest = entries.groupBy("remote_dir").agg(
        F.max(F.struct("listed_at", "listing_id")).getField("listing_id").alias("listing_id")
    )
    # Files are reduced to SHA-256 digest and length before anything else, so the shuffles carry 40
    # bytes per file rather than the file.
    digests = file_entries(entries).where(F.col("length") > 0).select(
        "remote_dir", "listing_id", "file_name", "length", F.sha2("content", 256).alias("_digest"))
    groups = digests.join(latest, ["remote_dir", "listing_id"], "left_semi").groupBy("remote_dir", "_digest", "length").agg(
        F.array_sort(F.collect_set("file_name")).alias("files")
    )
    return groups.where(F.size("files") >= 2).select("remote_dir", "files", "length")


def file_inventory_by_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listing: files, directories, empty and hidden files and total bytes."""
    entries = load_entries(spark, tables_dir, ["listing_id", "remote_dir", "listed_at", "kind", "file_name",
                                              "content"])
    is_file = F.col("kind") == KIND_FILE
    size = F.octet_length("content")
    hidden = F.col("file_name").startswith("_") | F.col("file_name").startswith(".")
    return entries.groupBy("listing_id").agg(
        F.first("remote_dir").alias("remote_dir"), F.first("listed_at").alias("listed_at"),
        F.count_if(is_file).alias("files"), F.count_if(F.col("kind") == KIND_DIR).alias("dirs"),
        F.count_if(is_file & (size == 0)).alias("empty_files"),
        F.count_if(is_file & hidden).alias("hidden_files"),
        F.coalesce(F.sum(F.when(is_file, size)), F.lit(0)).cast("bigint").alias("bytes"),
    )


# ---------------------------------------------------------------------------------------------
# SQL statements of the results (DuckDB, tables registered as views under their names).

INGEST_FILES_SQL = """
SELECT entry_id, listing_id, remote_dir, file_name, octet_length(content)::BIGINT AS length, content
FROM remote_files WHERE kind = 'file'
"""

PULL_REMOTE_FILES_SQL = """
WITH first AS (SELECT remote_dir, arg_min(listing_id, (listed_at, listing_id)) AS listing_id
               FROM remote_files GROUP BY remote_dir)
SELECT f.remote_dir, f.listing_id, f.file_name, octet_length(f.content)::BIGINT AS length, f.content
FROM remote_files f JOIN first USING (remote_dir, listing_id) WHERE f.kind = 'file'
"""

PULL_REMOTE_FILES_RETRY_SQL = """
WITH first AS (SELECT remote_dir, arg_min(listing_id, (listed_at, listing_id)) AS listing_id
               FROM remote_files WHERE kind = 'file' GROUP BY remote_dir)
SELECT f.remote_dir, f.listing_id, f.file_name, octet_length(f.content)::BIGINT AS length, f.content
FROM remote_files f JOIN first USING (remote_dir, listing_id) WHERE f.kind = 'file'
"""

INCREMENTAL_FILE_PULL_SQL = """
WITH listings AS (SELECT DISTINCT remote_dir, listing_id, listed_at FROM remote_files),
ordered AS (SELECT remote_dir, listing_id,
                   lag(listing_id) OVER (PARTITION BY remote_dir ORDER BY listed_at, listing_id) AS prev_id
            FROM listings),
files AS (SELECT remote_dir, listing_id, file_name, modified_at, content FROM remote_files WHERE kind = 'file'),
added_changed AS (
  SELECT c.listing_id, c.remote_dir, c.file_name,
         CASE WHEN p.file_name IS NULL THEN 'added'
              WHEN p.modified_at IS DISTINCT FROM c.modified_at OR p.content IS DISTINCT FROM c.content
              THEN 'changed' END AS change,
         octet_length(c.content)::BIGINT AS length
  FROM files c JOIN ordered o USING (remote_dir, listing_id)
  LEFT JOIN files p ON p.remote_dir = c.remote_dir AND p.listing_id = o.prev_id AND p.file_name = c.file_name),
removed AS (
  SELECT o.listing_id, p.remote_dir, p.file_name, 'removed' AS change, NULL::BIGINT AS length
  FROM ordered o JOIN files p ON p.remote_dir = o.remote_dir AND p.listing_id = o.prev_id
  WHERE NOT EXISTS (SELECT 1 FROM files c WHERE c.remote_dir = o.remote_dir AND c.listing_id = o.listing_id
                    AND c.file_name = p.file_name))
SELECT * FROM added_changed WHERE change IS NOT NULL
UNION ALL SELECT * FROM removed
"""

DUPLICATE_FILE_CONTENTS_SQL = """
WITH latest AS (SELECT remote_dir, arg_max(listing_id, (listed_at, listing_id)) AS listing_id
                FROM remote_files GROUP BY remote_dir),
f AS (SELECT r.remote_dir, r.file_name, r.content FROM remote_files r JOIN latest USING (remote_dir, listing_id)
      WHERE r.kind = 'file' AND octet_length(r.content) > 0)
SELECT remote_dir, list_sort(list(DISTINCT file_name)) AS files, any_value(octet_length(content))::BIGINT AS length
FROM f GROUP BY remote_dir, content HAVING count(DISTINCT file_name) >= 2
"""

FILE_INVENTORY_BY_KIND_SQL = """
SELECT listing_id, any_value(remote_dir) AS remote_dir, any_value(listed_at) AS listed_at,
       count(*) FILTER (WHERE kind = 'file') AS files, count(*) FILTER (WHERE kind = 'dir') AS dirs,
       count(*) FILTER (WHERE kind = 'file' AND octet_length(content) = 0) AS empty_files,
       count(*) FILTER (WHERE kind = 'file' AND (starts_with(file_name, '_') OR starts_with(file_name, '.')))
         AS hidden_files,
       coalesce(sum(octet_length(content)) FILTER (WHERE kind = 'file'), 0)::BIGINT AS bytes
FROM remote_files GROUP BY listing_id
"""

SQL_STATEMENTS = [
    ("ingest_files", ingest_files, INGEST_FILES_SQL),
    ("pull_remote_files", pull_remote_files, PULL_REMOTE_FILES_SQL),
    ("pull_remote_files_retry", pull_remote_files_retry, PULL_REMOTE_FILES_RETRY_SQL),
    ("incremental_file_pull", incremental_file_pull, INCREMENTAL_FILE_PULL_SQL),
    ("duplicate_file_contents", duplicate_file_contents, DUPLICATE_FILE_CONTENTS_SQL),
    ("file_inventory_by_kind", file_inventory_by_kind, FILE_INVENTORY_BY_KIND_SQL),
]


def config_settings(files: DataFrame) -> DataFrame:
    """One row per setting line in the files' ``content``, beside their other columns: ``line`` (its
    number), ``setting`` and ``value``, the texts before and after its first '='. Lines without '=' and
    those that start with '#' are no settings. Invalid UTF-8 reads as U+FFFD."""
    lines = F.split(F.make_valid_utf8(F.col("content").cast("string")), "\r\n|\n|\r")
    rows = files.select(*[c for c in files.columns if c != "content"], F.posexplode(lines).alias("line", "text"))
    name = F.substring_index("text", "=", 1)
    return rows.where(F.contains("text", F.lit("=")) & ~F.startswith("text", F.lit("#"))).select(
        "*", name.alias("setting"), F.substring("text", F.length(name) + 2, F.length("text")).alias("value")).drop("text")


def config_setting_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every setting that differs between a config file and its version in the listing before that has it.

    Each version's settings count as the new values of that version and as the old values of the next, and
    one aggregation lays both side by side. Only settings are shuffled, never whole files."""
    entries = load_entries(spark, tables_dir, ["entry_id", "listing_id", "listed_at", "remote_dir", "file_name", "kind", "content"])
    configs = entries.where((F.col("kind") == KIND_FILE) & F.lower("file_name").endswith(".cfg") & F.col("content").isNotNull())
    versions = Window.partitionBy("remote_dir", "file_name").orderBy(*_listing_order(), "entry_id")
    this = F.struct("entry_id", "listing_id", "remote_dir", "file_name")
    order = configs.select("entry_id", this.alias("this"), F.lead(this).over(versions).alias("next"),
                           F.lag("entry_id").over(versions).isNotNull().alias("compared"))
    settings = config_settings(configs.select("entry_id", "content")).join(order, "entry_id")
    value, nothing = F.struct("line", "value"), F.lit(None).cast("struct<line:int,value:string>")
    sides = F.array(F.when(F.col("compared"), F.struct(F.col("this").alias("entry"), nothing.alias("old"), value.alias("new"))),
                    F.when(F.col("next").isNotNull(), F.struct(F.col("next").alias("entry"), value.alias("old"), nothing.alias("new"))))
    # of a name that a file repeats, the last line counts
    both = (settings.select("setting", F.explode(F.array_compact(sides)).alias("side")).groupBy("side.entry", "setting")
            .agg(F.max("side.old")["value"].alias("old_value"), F.max("side.new")["value"].alias("new_value")))
    change = F.when(F.col("old_value").isNull(), "added").when(F.col("new_value").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        "entry.*", "setting", change.alias("change"), "old_value", "new_value")
