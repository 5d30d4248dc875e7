"""The current issue table from archives that Spark reads in many splits."""

from __future__ import annotations

import csv
import random

from issueloom.operators.issues import ISSUE_COLUMNS, ISSUE_CSV_HEADER
from issueloom.plans import runs
from issueloom.plans.archive import archive_records, current_from_archive


def test_records_are_numbered_over_all_splits(spark, tmp_path):
    chance, number, last, count = random.Random(1), 0, {}, {}
    for part in range(3):
        with open(tmp_path / f"part-{part}.csv", "w", newline="", encoding="utf-8") as file:
            out = csv.writer(file, lineterminator="\n")
            out.writerow(ISSUE_CSV_HEADER)
            for _ in range(700 * part):
                # invented texts with quotes, commas, outer spaces and a line separator that ends no line
                key = f"K-{chance.randint(1, 90)}" if chance.random() < 0.7 else "HOT-1"
                row = ["P", key, chance.choice(["Open", ""]), ' "x", ', "\tt", f"say  {chance.random()} ", chance.choice(['"', "PERF"])]
                out.writerow(row)
                number += 1
                last[key], count[key] = (*row, number), count.get(key, 0) + 1
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "3000")
    try:
        assert archive_records(spark, str(tmp_path)).select("file", "split").distinct().count() > 20
        found = current_from_archive(spark, str(tmp_path)).collect()
        written = runs.run_archive_migration(spark, str(tmp_path), f"{tmp_path}-table").collect()
    finally:
        spark.conf.set(size, before)
    assert {x.key: tuple(x) for x in found} == {k: (*row, count[k]) for k, row in last.items()} and len(found) == len(last)
    assert sorted(written) == sorted(found)


def test_an_archive_without_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",".join(ISSUE_CSV_HEADER) + "\n")
    found = current_from_archive(spark, str(tmp_path))
    assert found.columns == [*ISSUE_COLUMNS, "last_record", "records"] and found.count() == 0
