"""Physical plans: filters and columns reach the scan, no Python or Cartesian steps."""

import pytest

from tunestar.plans import jobs


def _plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_fact_plan_prunes_pushes_and_stays_in_the_jvm(spark, sf001):
    plan = _plan(jobs.star_tables(spark, sf001, keys=False)["songplays"])
    blocks = plan.split("\n\n")
    scan = [b for b in blocks if "Scan parquet" in b and "listen_events" in b][0]
    pushed = [line for line in scan.splitlines() if line.startswith("PushedFilters")][0]
    for term in ("IsNotNull(ts)", "IsNotNull(song)", "IsNotNull(userId)", "StringStartsWith(page,NextSong)"):
        assert term in pushed
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Only the columns the fact needs leave the log scan.
    schema = [line for line in scan.splitlines() if line.startswith("ReadSchema")][0]
    assert "registration" not in schema and "firstName" not in schema


@pytest.mark.parametrize(
    "name",
    ["plays_per_hour", "session_summary", "listener_level_history", "top_artist_per_location", "check_foreign_keys",
     "unmatched_plays", "listening_streaks", "daily_active_listeners"],
)
def test_reports_have_no_cartesian_or_python_steps(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan


def test_listener_windows_are_chunked(spark, sf001):
    plan = _plan(jobs.listener_level_history(spark, sf001))
    # The per-row window is partitioned by listener and hour chunk, not listener alone.
    assert "__chunk" in plan
