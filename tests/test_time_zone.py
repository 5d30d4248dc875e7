"""Results name instants and UTC dates, whatever the session's time zone is."""

from __future__ import annotations

import pytest

from landed import data_dir
from issueloom.plans import exportlog, snapshots


@pytest.mark.parametrize("job", [exportlog.weekly_created_counts, exportlog.assignee_open_load,
                                 exportlog.project_activity_rank, snapshots.time_to_resolution])
def test_session_time_zone_does_not_change_results(spark, job):
    def rows():
        return sorted((tuple(r) for r in job(spark, data_dir("odd")).collect()), key=repr)

    utc = rows()
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    try:
        shifted = rows()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # collect() renders timestamps in the Python process's zone, so equal values mean equal
    # instants; dates must be the same UTC dates.
    assert shifted == utc
