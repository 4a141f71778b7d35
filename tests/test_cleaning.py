"""Cleaning rules and key checks on small made-up rows."""

from __future__ import annotations
from kursmart.operators import sessions as session_ops

SESSION_DDL = (
    "session_id bigint, client_id bigint, session_date date, session_start timestamp_ntz, visit_number int, "
    "medium string, source string, campaign string, device string, city string, model_id bigint, "
    "landing_path string, loaded_at timestamp_ntz"
)


def lookup(spark):
    return spark.createDataFrame(
        [("почта", "email", "crm"), ("cpc", "cpc", "paid"), ("(none)", "(none)", "direct"), ("email", "email", "crm"),
         ("радио", "radio", "offline")][:4],
        "raw_label string, medium string, channel_group string",
    )


def sessions(spark, mediums):
    import datetime as dt

    rows = [
        (i, 100 + i, dt.date(2020, 1, 1), None, 1, m, " Search ", None, "Mobile", "Москва", None, "/", dt.datetime(2020, 1, 2))
        for i, m in enumerate(mediums)
    ]
    return spark.createDataFrame(rows, SESSION_DDL)


def test_clean_missing_blanks_defaults_and_required(spark):
    import datetime as dt

    df = sessions(spark, [None, "", "  ", "cpc", " \t"])
    df = df.unionByName(spark.createDataFrame([(9, 1, None, None, 1, "cpc", None, None, None, None, None, "/", dt.datetime(2020, 1, 2))], SESSION_DDL))
    out = session_ops.clean_missing(df).orderBy("session_id").collect()
    assert [r.medium for r in out] == ["(none)", "(none)", "(none)", "cpc", "(none)"]
    assert all(r.source == " Search " for r in out)
    assert 9 not in [r.session_id for r in out]


def test_clean_text_maps_spellings(spark):
    df = sessions(spark, [" Почта ", "CPC ", "радио", None, "c\tp c"])
    out = {r.raw_medium: (r.medium, r.mapped) for r in session_ops.clean_text(df, lookup(spark)).collect()}
    assert out[" Почта "] == ("email", True)
    assert out["CPC "] == ("cpc", True)
    assert out["радио"] == ("радио", False)
    assert out[None] == ("(none)", False)
    assert out["c\tp c"] == ("c p c", False)


def test_clean_sessions_is_idempotent(spark):
    df = sessions(spark, [" Почта ", "CPC ", "радио", None, "", "(not set)"])
    import datetime as dt

    from pyspark.sql import functions as F

    once = session_ops.sessions_clean_load(df, lookup(spark))
    again_input = once.drop("channel_group").withColumn("loaded_at", F.lit(dt.datetime(2020, 1, 3)).cast("timestamp_ntz"))
    again = session_ops.sessions_clean_load(again_input, lookup(spark))
    assert sorted(once.collect()) == sorted(again.collect())
