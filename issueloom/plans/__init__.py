"""Whole jobs over the landed tables. Each job takes ``(spark, tables_dir)`` and returns a DataFrame."""
