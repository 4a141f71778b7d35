"""Feed parsing and document checks on hand-written documents (all values are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from kursmart.functions.dates import date_spine
from kursmart.operators import feeds
from kursmart.operators import rates as rate_ops

D = dt.date(2020, 1, 12)

# Made-up XML documents, each requested for 2020-01-12.
XML_DOCS = {
    1: '<R Date="11.01.2020"><Valute><CharCode>USD</CharCode><Nominal>1</Nominal><Name>Доллар</Name><Value>61,2500</Value></Valute>'
    "<Valute><CharCode>EUR</CharCode><Nominal>1</Nominal><Value>68,0400</Value></Valute></R>",
    2: "<R><Valute><CharCode>USD</CharCode><Nominal>10</Nominal><Value>612,5</Value></Valute></R>",
    3: "<R><Valute><CharCode>GBP</CharCode><Value>junk</Value></Valute><Valute><CharCode>usd</CharCode></Valute>"
    "<Valute><CharCode> USD </CharCode></Valute><Valute><CharCode/></Valute></R>",
    4: "<R><Valute><CharCode>USD</CharCode><Nominal>1</Nominal><Value>61,1</Value></Valute>"
    "<Valute><CharCode>USD</CharCode><Nominal>1</Nominal><Value>99,9</Value></Valute></R>",
    5: "<html><body>503</body></html>",
    6: "<R><Valute><Char",
    7: "<R><Valute><Nominal>1</Nominal></Valute></R>",
    8: "<R><Valute><CharCode>USD</CharCode><Nominal>1</Nominal><Value>61,25</Value></Valute>"
    "<Valute><CharCode>EUR</CharCode><Nominal>1</Nominal><Value>n/a</Value></Valute></R>",
}

# Made-up JSON snapshots.
JSON_DOCS = {
    11: '{"Date":"2020-03-01T00:30:00+03:00","Valute":{"USD":{"Nominal":1,"Value":66.99},"EUR":{"Nominal":1,"Value":73.7},"GBP":{"Value":"junk"}}}',
    12: '{"Date":"2020-03-01T23:30:00-0500","Valute":{"USD":{"Nominal":1,"Value":67},"EUR":{"Nominal":1,"Value":74}}}',
    13: '{"Date":"2020-03-01T11:30:00+03:00","Valute":{"USD":{"Nominal":1,"Value":66.99}}}',
    14: '{"Date":"2020-03-01T11:30:00","Valute":{"USD":{"Nominal":1,"Value":67},"EUR":{"Nominal":1,"Value":74}}}',
    15: '{"Date":"2020-03-01T11:30:00Z","Valute":{"USD":{"Nominal":1,"Value":null},"EUR":{"Nominal":1,"Value":74}}}',
    16: '{"Date":',
    17: '{"Date":"2020-03-02T11:30:00Z","Valute":{"USD":{"Nominal":1.0,"Value":67},"EUR":{"Nominal":1,"Value":74}}}',
    18: '{"Date":"2020-03-02T11:30:00Z","Valute":{"USD":{"Nominal":"1","Value":67},"EUR":{"Nominal":1,"Value":"74,5"}}}',
}


def feed_frame(spark, xml_docs=XML_DOCS, json_docs=JSON_DOCS, cp1251_ids=()):
    rows = []
    for seq, text in xml_docs.items():
        body = text.encode("utf-8")
        if seq in cp1251_ids:
            body = ('<?xml version="1.0" encoding="windows-1251"?>' + text).encode("cp1251")
        rows.append((seq, "xml", D, dt.datetime(2020, 2, 1), bytearray(body)))
    for seq, text in json_docs.items():
        rows.append((seq, "json", None, dt.datetime(2020, 3, 1), bytearray(text.encode("utf-8"))))
    return spark.createDataFrame(
        rows, "ingest_seq bigint, feed string, request_date date, landed_at timestamp_ntz, body binary"
    )


def empty_rates(spark):
    return spark.createDataFrame(
        [], "rate_date date, currency_code string, nominal int, rate_value decimal(12,4), update_timestamp timestamp_ntz"
    )


def test_date_spine_includes_both_ends_and_leap_day(spark):
    days = [r.day for r in date_spine(spark, "2020-01-01", "2020-02-29").collect()]
    assert len(days) == 60 and days[-1] == dt.date(2020, 2, 29)
    assert date_spine(spark, "2020-01-01", "2020-01-01").count() == 1
    assert date_spine(spark, "2020-01-03", "2020-01-01").count() == 0


def test_xml_extract_keeps_broken_and_empty_documents(spark):
    out = {(r.ingest_seq, r.position): r for r in feeds.xml_rates_extract(feeds.feed_payloads(feed_frame(spark))).collect()}
    assert out[(1, 0)].raw_value == "61,2500" and out[(1, 1)].currency_code == "EUR"
    assert out[(3, 2)].currency_code == " USD " and out[(3, 3)].currency_code == ""
    assert out[(5, None)].malformed is False
    assert out[(6, None)].malformed is True and out[(6, None)].currency_code is None
    assert out[(7, 0)].currency_code is None and out[(7, 0)].raw_nominal == "1"
    assert all(r.rate_date == D for r in out.values())


def test_xml_document_reasons(spark):
    checked = feeds.xml_checked(feeds.feed_payloads(feed_frame(spark)), ("USD", "EUR"))
    reasons = {r.ingest_seq: r.reason for r in checked.collect()}
    assert reasons == {1: None, 2: None, 3: None, 4: None, 5: None, 6: "malformed", 7: "missing_code", 8: "bad_number"}


def test_backfill_first_quote_wins_and_bad_document_is_whole(spark):
    result = rate_ops.rates_backfill(empty_rates(spark), feed_frame(spark), "2020-01-01", "2020-01-31", ("USD", "EUR"))
    rows = {(r.rate_date, r.currency_code): (r.nominal, r.rate_value, r.update_timestamp) for r in result.rates.collect()}
    assert rows == {
        (D, "USD"): (1, Decimal("61.2500"), None),
        (D, "EUR"): (1, Decimal("68.0400"), None),
    }
    assert {r.ingest_seq: r.reason for r in result.rejects.collect()} == {6: "malformed", 7: "missing_code", 8: "bad_number"}


def test_windows_1251_documents_decode_like_utf8(spark):
    frame = feed_frame(spark, xml_docs={1: XML_DOCS[1], 9: XML_DOCS[1]}, json_docs={}, cp1251_ids=(9,))
    text = {r.ingest_seq: r.payload for r in feeds.feed_payloads(frame).collect()}
    assert "Доллар" in text[9] and text[9].endswith(text[1])
    quotes = feeds.xml_rates_extract(feeds.feed_payloads(frame)).collect()
    by_doc = {}
    for r in quotes:
        by_doc.setdefault(r.ingest_seq, []).append((r.position, r.currency_code, r.raw_nominal, r.raw_value))
    assert sorted(by_doc[1]) == sorted(by_doc[9])


def test_json_extract_and_reasons(spark):
    payloads = feeds.feed_payloads(feed_frame(spark, xml_docs={}))
    rows = {(r.ingest_seq, r.currency_code): r for r in feeds.json_rates_extract(payloads, ("USD", "EUR")).collect()}
    assert rows[(11, "USD")].rate_date == dt.date(2020, 3, 1) and rows[(11, "USD")].raw_value == "66.99"
    assert rows[(12, "EUR")].rate_date == dt.date(2020, 3, 1)
    assert rows[(13, "EUR")].present is False
    assert rows[(14, "USD")].rate_date is None and rows[(14, "USD")].date_text == "2020-03-01T11:30:00"
    assert rows[(16, "USD")].malformed is True and rows[(16, "USD")].present is None
    assert rows[(17, "USD")].raw_nominal == "1.0"
    reasons = {r.ingest_seq: r.reason for r in feeds.json_checked(payloads, ("USD", "EUR")).collect()}
    assert reasons == {
        11: None,
        12: None,
        13: "missing_currency",
        14: "bad_date",
        15: "bad_number",
        16: "malformed",
        17: "bad_number",
        18: "bad_number",
    }


@pytest.mark.parametrize(
    "text, expected",
    [("61,2500", Decimal("61.2500")), ("612,5", Decimal("612.5000")), ("n/a", None), (" 1,23456 ", Decimal("1.2346")), ("1e3", None)],
)
def test_decimal_comma(spark, text, expected):
    from pyspark.sql import functions as F

    from kursmart.functions.numbers import parse_decimal_comma

    got = spark.createDataFrame([(text,)], "v string").select(parse_decimal_comma(F.col("v")).alias("x")).first().x
    assert got == expected


def test_request_plan_lists_dates_without_accepted_quotes(spark):
    from kursmart.operators.rates import dates_to_request

    plan = {r.request_date: (r.status, r.request_param, r.request_url) for r in dates_to_request(
        spark, feed_frame(spark), "2020-01-11", "2020-01-13", ("USD", "EUR"), "https://feed.test/daily"
    ).collect()}
    assert set(plan) == {dt.date(2020, 1, 11), dt.date(2020, 1, 13)}
    assert plan[dt.date(2020, 1, 11)] == ("missing", "11/01/2020", "https://feed.test/daily?date_req=11/01/2020")


def test_union_parts_fills_missing_columns(spark):
    from kursmart.operators.tables import union_parts

    a = spark.createDataFrame([(1, "x")], "id bigint, v string")
    b = spark.createDataFrame([(2,)], "id bigint")
    assert sorted(union_parts(a, b).collect()) == sorted([(1, "x"), (2, None)])
