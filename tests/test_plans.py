"""Plan checks: no Python evaluation in any batch job, and no rows gathered into a single partition."""

from __future__ import annotations

import pytest

from kursmart.plans import dealer_queries as q
from tests.conftest import scale_folder

# Jobs that write tables or talk to a database are checked by running them elsewhere.
WRITING = {
    "rates_backfill", "rates_daily_update", "rates_history_build", "sessions_clean_load", "sales_mart_build",
    "dashboard_refresh", "db_normalize_load", "mart_db_export", "rates_db_export", "markov_attribution",
    "conversion_propensity",
}
JOBS = sorted(
    name for name in dir(q)
    if callable(getattr(q, name)) and getattr(getattr(q, name), "__module__", "") == q.__name__ and name not in WRITING
)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_is_jvm_only_and_partitioned(spark, name):
    text = plan_text(getattr(q, name)(spark, scale_folder("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text, f"{name} evaluates Python: {node}"
    lines = text.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            # only a global aggregate's partial results (one row per task) may meet in one partition
            assert "Aggregate(keys=[]" in child and "partial_" in child, f"{name} gathers rows into one partition: {child}"
