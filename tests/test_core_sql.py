"""The DataFrame jobs agree with the same logic stated in SQL and run in DuckDB."""

import pytest

from driftwatch.operators import colors, staging
from driftwatch.plans import jobs
from tests.compare import assert_same_rows, duckdb_frame

CASES = [
    ("stage_snapshots", jobs.stage_snapshots_job, staging.STAGED_SNAPSHOTS_SQL, ()),
    ("eligible_snapshots", jobs.eligible_snapshots_job, staging.ELIGIBLE_SNAPSHOTS_SQL, ()),
    ("stage_audit", jobs.stage_audit_job, staging.STAGED_AUDIT_SQL, ()),
    ("stage_route_colors", jobs.stage_route_colors_job, staging.STAGED_ROUTE_COLORS_SQL, ()),
    ("attach_colors_longest_match", jobs.attach_colors_longest_match_job,
     colors.LONGEST_MATCH_COLORS_SQL, ()),
    ("attach_colors_exact", jobs.attach_colors_exact_job, colors.EXACT_MATCH_COLORS_SQL, ()),
]


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name,job,sql,ignore", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(request, spark, folder, name, job, sql, ignore):
    root = request.getfixturevalue(folder)
    actual = job(spark, root).toPandas()
    expected = duckdb_frame(sql, root)
    assert_same_rows(actual, expected, ignore=ignore)
