"""CSV exports, landed files and publishing on small made-up inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from kursmart.plans import publish
from kursmart.session import work_dir


def test_publish_versions_and_replay(spark):
    root = work_dir(spark, "published")
    df1 = spark.createDataFrame([(1,)], "v int")
    df2 = spark.createDataFrame([(2,)], "v int")
    assert publish.publish(df1, root) == 1
    assert publish.publish(df2, root) == 2
    assert publish.publish(df1, root, version=2) == 2
    assert [r.v for r in publish.read_latest(spark, root).collect()] == [2]
    assert publish.published_versions(spark, root) == [1, 2]


def test_date_spine_reversed_range_is_empty(spark):
    from kursmart.functions.dates import date_spine

    assert date_spine(spark, dt.date(2020, 3, 1), dt.date(2020, 2, 1)).count() == 0


def test_context_reads_a_published_rate_history(spark):
    from tests.conftest import scale_folder

    from kursmart.plans.context import DealerData

    folder = scale_folder("sf0.001")
    built = DealerData(spark, folder).rates_history
    root = work_dir(spark, "rates-published")
    publish.publish(built, root)
    reused = DealerData(spark, folder, rates_root=root).rates_history
    assert sorted(reused.collect()) == sorted(built.collect())
