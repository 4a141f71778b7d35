"""Every mart report against its DuckDB restatement over the same (brute-force checked) mart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kursmart.operators.reports import REPORT_SQL
from kursmart.plans import dealer_queries as q
from kursmart.plans.context import DealerData
from tests.conftest import canonical, duck, scale_folder


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def with_mart(request, spark):
    folder = scale_folder(request.param)
    data = DealerData(spark, folder)
    con = duck(folder)
    con.register("mart_arrow", data.report_mart.toArrow())
    con.execute("CREATE VIEW mart AS SELECT * FROM mart_arrow")
    con.register("usd_arrow", data.rates_history.filter(F.col("currency_code") == "USD").toArrow())
    con.execute("CREATE VIEW usd_rates AS SELECT * FROM usd_arrow")
    return folder, con


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_equals_sql(spark, with_mart, name):
    folder, con = with_mart
    got = canonical(getattr(q, name)(spark, folder).collect())
    want = canonical(con.execute(REPORT_SQL[name]).fetchall())
    assert len(got) == len(want)
    assert got == want
