"""issueloom: issue-tracker landing data turned into analysis-ready Spark tables.

The package is organised by role:

* ``sources``   -- reading landed tables and files, and the CSV / file sinks.
* ``functions`` -- Column-level building blocks (time texts, JSON values, HTML, URLs).
* ``operators`` -- DataFrame-to-DataFrame steps (parse, explode, validate, flatten, rank).
* ``plans``     -- whole jobs over the landed tables, each taking ``(spark, tables_dir)``.
* ``streaming`` -- the continuous forms of the jobs, on Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
