"""Documents with anything after their end, long prologs and odd white space (all values are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kursmart.functions.numbers import parse_decimal_comma, parse_int, round_half_up_money
from kursmart.functions.text import decode_xml_document
from kursmart.operators import feeds, rate_analytics, rates
from tests.test_feeds import feed_frame

ENTRY = "<Valute><CharCode>USD</CharCode><Nominal>1</Nominal><Value>61,25</Value></Valute>"
SNAPSHOT = '{"Date":"2020-03-01T11:30:00Z","Valute":{"USD":{"Nominal":1,"Value":67},"EUR":{"Nominal":1,"Value":74}}}'


def test_text_after_the_end_makes_a_document_malformed(spark):
    xml = {
        1: f"<R>{ENTRY}</R>",
        2: f"<R>{ENTRY}</R>junk",
        3: f"<R>{ENTRY}</R><R/>",
        4: f"<R>{ENTRY}</R><S/>",
        5: f'<?xml version="1.0"?>\n<R>{ENTRY}</R>\n<!-- end -->\n',
        6: f"<R>{ENTRY.replace('>1<', '> 1 <').replace('61,25', ' 61,25 ')}</R>",
    }
    json = {11: SNAPSHOT, 12: SNAPSHOT + " trailing", 13: SNAPSHOT + "," + SNAPSHOT, 14: f" {SNAPSHOT}\n", 15: "[]", 16: ""}
    got = {r.ingest_seq: r.reason for r in feeds.feed_quarantine(feed_frame(spark, xml, json)).collect()}
    assert got == {1: None, 2: "malformed", 3: "malformed", 4: "malformed", 5: None, 6: None, 11: None, 12: "malformed", 13: "malformed", 14: None, 15: "malformed", 16: "malformed"}


def test_no_document_stops_the_job_and_each_gets_its_reason(spark):
    prolog = '<?xml version="1.0" encoding="UTF-8"?>'
    accepted = [
        f"\ufeff{prolog}<R>{ENTRY}</R>",  # a byte-order mark
        f'{prolog}<!DOCTYPE R [<!ELEMENT R ANY><!ENTITY a "x]>y">]><R>{ENTRY}</R>',
        f"<R>{ENTRY}<R>inner</R></R>",
        f"<R>{ENTRY}</R><!-- <R></R> --><?note x?>",
        f"<R a='>'>{ENTRY}<![CDATA[</R><R>]]></R>",
        f"<R>it's > {ENTRY}</R>",
        f"<R>{ENTRY * 3000}</R>",
        "<R/>",
    ]
    malformed = [
        f"{prolog}<R>{ENTRY}</R>{prolog}<R>{ENTRY}</R>",  # two documents in one file
        f"<R>{ENTRY}</R></w><w>",
        f"<R>{ENTRY}</R><![CDATA[ ]]>",
        f"<R>{ENTRY}</R>{prolog}",
        f"<R>{ENTRY}</R>&amp;",
        f"<R>{ENTRY}</R><!-- open",
        f"<!-- first -->{prolog}<R>{ENTRY}</R>",
        "<R/><R/>",
        f"<R>{ENTRY}",
        "plain",
        "",
    ]
    docs = dict(enumerate(accepted + malformed))
    json = {101: SNAPSHOT + "] junk", 102: SNAPSHOT + ',"x"] junk', 103: SNAPSHOT.replace("67", "067"), 104: SNAPSHOT.replace("67", "67.1.2")}
    got = {r.ingest_seq: r.reason for r in feeds.feed_quarantine(feed_frame(spark, docs, json)).collect()}
    assert [got[i] for i in range(len(accepted))] == [None] * len(accepted)
    assert {got[i] for i in [*range(len(accepted), len(docs)), *json]} == {"malformed"}


def test_numbers_of_a_snapshot_stay_as_written(spark):
    text = SNAPSHOT.replace('"Value":67', '"Name":"a \\" 12: -3.10 {","Value": 73.70').replace(":74", ":-1.50E1").replace('"Valute":{', '"Valute":{"036":{"Value":5},')
    rows = feeds.json_rates_extract(feeds.feed_payloads(feed_frame(spark, {}, {1: text}))).collect()
    assert {(r.currency_code, r.raw_nominal, r.raw_value) for r in rows} == {("USD", "1", "73.70"), ("EUR", "1", "-1.50E1")}


def test_charset_is_found_behind_a_long_prolog(spark):
    text = f'<?xml version="1.0" {" " * 500}encoding="windows-1251"?><R>Доллар</R>'
    row = spark.createDataFrame([(bytearray(text.encode("cp1251")),)], "body binary").select(decode_xml_document(F.col("body"))).first()
    assert "Доллар" in row[0]


def test_numbers_with_odd_white_space_and_zero_nominal(spark):
    row = spark.range(1).select(parse_int(F.lit(" 10\t")), parse_decimal_comma(F.lit(" 1,5 ")), parse_int(F.lit("1 0")), round_half_up_money(F.lit(1).cast("decimal(18,6)"), F.lit(0))).first()
    assert (row[0], float(row[1]), row[2], row[3]) == (10, 1.5, None, None)


def test_days_without_rates_and_coverage(spark):
    day = lambda n: dt.date(2020, 2, n)
    table = spark.createDataFrame([(day(1), "USD"), (day(1), "EUR"), (day(2), "USD"), (day(4), "EUR"), (day(3), "GBP")], "rate_date date, currency_code string")
    missing = rates.dates_without_rates(spark, table, "2020-02-01", "2020-02-04")
    plan = rates.feed_request_plan(missing, "http://feed").orderBy("request_date").collect()
    assert [r.request_date for r in plan] == [day(2), day(3), day(4)] and plan[0].request_url == "http://feed?date_req=02/02/2020"
    rows = rate_analytics.rate_coverage_by_month(table, 2020).collect()
    assert len(rows) == 36 and sum(r.n_days for r in rows) == 3 * 366
    assert {(r.currency_code, r.n_rate_days, r.coverage) for r in rows if r.n_rate_days} == {("USD", 2, 2 / 29), ("EUR", 2, 2 / 29), ("GBP", 1, 1 / 29)}
