"""Rate analytics against DuckDB restatements over the same rate history."""

from __future__ import annotations

import pytest

from kursmart.operators import rate_analytics as ra
from kursmart.plans import dealer_queries as q
from kursmart.plans.context import DealerData
from tests.conftest import canonical, duck, scale_folder

CASES = [
    (q.rate_daily_change, ra.RATE_DAILY_CHANGE_SQL),
    (q.rate_moving_average, ra.RATE_MOVING_AVERAGE_SQL),
    (q.rate_monthly_stats, ra.RATE_MONTHLY_STATS_SQL),
    (q.rate_gaps, ra.RATE_GAPS_SQL),
    (q.rate_pivot_daily, ra.RATE_PIVOT_DAILY_SQL),
    (q.rate_calendar_filled, ra.RATE_CALENDAR_FILLED_SQL),
    (q.cross_rates, ra.CROSS_RATES_SQL),
    (q.rate_asof_join, ra.RATE_ASOF_JOIN_SQL),
    (q.rate_table_diff, ra.RATE_TABLE_DIFF_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def with_rates(request, spark):
    folder = scale_folder(request.param)
    rates = DealerData(spark, folder).rates_history.toArrow()
    con = duck(folder)
    con.register("rates_arrow", rates)
    con.execute("CREATE VIEW rates AS SELECT * FROM rates_arrow")
    return folder, con


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_rate_analytics_equal_sql(spark, with_rates, job, sql):
    folder, con = with_rates
    got = canonical(job(spark, folder).collect())
    want = canonical(con.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
