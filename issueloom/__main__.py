"""Command line: ``python -m issueloom <job> ...``.

Jobs:
  export   TABLES OUT FEED        issue export of one feed, with quarantines
  captured TABLES OUT FEED        the same export from browser-captured pages
  landed   FOLDER OUT FEED        the same export from one file per response, with CRLF record ends
  merge    TABLES OUTPUT          summary merge to CSV, counts printed
  pull     TABLES DEST [exists|non_empty]   load remote directories once
  state    TABLES STATE VERSION   bring the current issue table up to date
  register TABLES ROOT VERSION    bring the register of all known issues up to date
  archive  FOLDER OUTPUT          current issue table from an accumulated export CSV
  history  TABLES OUTPUT          status history of every issue
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from .plans import runs


def main(argv: list[str]) -> int:
    if len(argv) < 3:
        print(__doc__)
        return 2
    job, args = argv[0], argv[1:]
    spark = SparkSession.builder.appName(f"issueloom-{job}").getOrCreate()
    exports = {"export": runs.run_issue_export, "captured": runs.run_captured_export, "landed": runs.run_landed_export}
    if job in exports:
        exports[job](spark, args[0], args[1], args[2]).show(truncate=False)
    elif job == "merge":
        runs.run_summary_merge(spark, args[0], args[1]).show(truncate=False)
    elif job == "pull":
        runs.run_file_pull(spark, args[0], args[1], args[2] if len(args) > 2 else "exists")
    elif job == "state":
        runs.run_state_upsert(spark, args[0], args[1], int(args[2]))
    elif job == "register":
        runs.run_issue_register(spark, args[0], args[1], int(args[2]))
    elif job == "archive":
        runs.run_archive_migration(spark, args[0], args[1])
    elif job == "history":
        runs.run_status_history(spark, args[0], args[1])
    else:
        print(__doc__)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
