"""The rate history against a plain-Python reading of the same feed documents.

The documents are parsed one by one with the standard library's XML and JSON parsers and the load
rules are applied in loops, the slow obvious way; the Spark job must give the same table.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import xml.etree.ElementTree as ET
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from kursmart.plans.context import DealerData
from tests.conftest import scale_folder

CODES = ("USD", "EUR", "JPY")
START, END = dt.date(2020, 1, 1), dt.date(2020, 12, 31)
RUN_TS = dt.datetime(2021, 1, 1)
_INT = re.compile(r"^\s*[+-]?[0-9]+\s*$")
_DEC = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$")
_ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})$")


def q4(x):
    try:
        v = Decimal(x).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal("100000000") else None


def xml_quotes(body: bytes):
    """(reason, [(code, nominal, value)]) for one XML document."""
    head = body[:200].decode("latin-1")
    m = re.search(r"encoding\s*=\s*[\"']([A-Za-z0-9._:-]+)[\"']", head)
    charset = m.group(1).lower() if m else "utf-8"
    text = body.decode("cp1251" if charset in ("windows-1251", "cp1251") else "utf-8", errors="replace")
    text = re.sub(r"^\s*<\?xml[^>]*\?>", "", text)
    try:
        root = ET.fromstring(text)
    except ET.ParseError:
        return "malformed", []
    entries = root.findall("Valute")
    if any(e.find("CharCode") is None for e in entries):
        return "missing_code", []
    out = []
    for e in entries:
        code = e.find("CharCode").text or ""
        if code not in CODES:
            continue
        nom_el, val_el = e.find("Nominal"), e.find("Value")
        nom = nom_el.text if nom_el is not None else None
        val = (val_el.text or "") if val_el is not None else None
        nominal = int(nom) if nom is not None and _INT.match(nom) else None
        value = q4(val.replace(",", ".").strip()) if val is not None and _DEC.match(val.replace(",", ".")) else None
        if nominal is None or value is None:
            return "bad_number", []
        out.append((code, nominal, value))
    return None, out


def json_quotes(body: bytes):
    try:
        doc = json.loads(body.decode("utf-8"), parse_float=Decimal)
    except (ValueError, UnicodeDecodeError):
        return "malformed", None, []
    if not isinstance(doc, dict):
        return "malformed", None, []
    date = doc.get("Date")
    if not isinstance(date, str) or not _ISO.match(date):
        return "bad_date", None, []
    try:
        day = dt.date.fromisoformat(date[:10])
        dt.datetime.strptime(date[:19], "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return "bad_date", None, []
    valute = doc.get("Valute")
    if not isinstance(valute, dict) or any(c not in valute for c in CODES):
        return "missing_currency", None, []
    out = []
    for c in CODES:
        member = valute[c] if isinstance(valute[c], dict) else {}
        nom, val = member.get("Nominal"), member.get("Value")
        if type(nom) is not int or isinstance(val, bool) or not isinstance(val, (int, Decimal)):
            return "bad_number", None, []
        out.append((c, nom, q4(val)))
    return None, day, out


def expected_history(folder: str):
    table = {
        (r["rate_date"], r["currency_code"]): [r["nominal"], r["rate_value"], r["update_timestamp"]]
        for r in pq.read_table(f"{folder}/currency_rates.parquet").to_pylist()
    }
    feed = sorted(pq.read_table(f"{folder}/rate_feed.parquet").to_pylist(), key=lambda r: r["ingest_seq"])
    inserted = {}
    for doc in feed:
        if doc["feed"] != "xml" or not (START <= doc["request_date"] <= END):
            continue
        reason, quotes = xml_quotes(doc["body"])
        for code, nominal, value in quotes:
            inserted.setdefault((doc["request_date"], code), (nominal, value))
    for key, (nominal, value) in inserted.items():
        table.setdefault(key, [nominal, value, None])
    quoted = {}
    for doc in feed:
        if doc["feed"] != "json":
            continue
        reason, day, quotes = json_quotes(doc["body"])
        for code, nominal, value in quotes:
            quoted.setdefault((day, code), []).append((nominal, value))
    for key, versions in quoted.items():
        nominal, value = versions[-1]
        if key in table:
            table[key] = [nominal, value, RUN_TS]
        else:
            table[key] = [nominal, value, RUN_TS if len(versions) >= 2 else None]
    return {k: tuple(v) for k, v in table.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_rate_history_matches_plain_python(spark, scale):
    folder = scale_folder(scale)
    got = {
        (r.rate_date, r.currency_code): (r.nominal, r.rate_value, r.update_timestamp)
        for r in DealerData(spark, folder).rates_history.collect()
    }
    assert got == expected_history(folder)


def brute_xml_entries(body: bytes):
    """Rows of the raw XML extract for one document: (malformed, position, code, nominal, value)."""
    head = body[:200].decode("latin-1")
    m = re.search(r"encoding\s*=\s*[\"']([A-Za-z0-9._:-]+)[\"']", head)
    charset = m.group(1).lower() if m else "utf-8"
    text = body.decode("cp1251" if charset in ("windows-1251", "cp1251") else "utf-8", errors="replace")
    text = re.sub(r"^\s*<\?xml[^>]*\?>", "", text)
    try:
        root = ET.fromstring(text)
    except ET.ParseError:
        return [(True, None, None, None, None)]
    entries = root.findall("Valute")
    if not entries:
        return [(False, None, None, None, None)]

    def text_of(e, tag):
        child = e.find(tag)
        return None if child is None else (child.text or "")

    return [(False, i, text_of(e, "CharCode"), text_of(e, "Nominal"), text_of(e, "Value")) for i, e in enumerate(entries)]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_xml_extract_matches_standard_parser(spark, scale):
    from kursmart.plans import dealer_queries as q

    folder = scale_folder(scale)
    got = sorted(
        ((r.ingest_seq, r.malformed, r.position, r.currency_code, r.raw_nominal, r.raw_value) for r in q.xml_rates_extract(spark, folder).collect()),
        key=repr,
    )
    want = []
    for doc in pq.read_table(f"{folder}/rate_feed.parquet").to_pylist():
        if doc["feed"] == "xml":
            want += [(doc["ingest_seq"], *row) for row in brute_xml_entries(doc["body"])]
    assert got == sorted(want, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_feed_reasons_match_plain_python(spark, scale):
    from kursmart.operators import feeds

    folder = scale_folder(scale)
    got = {r.ingest_seq: r.reason for r in feeds.feed_quarantine(DealerData(spark, folder).raw.rate_feed, CODES).collect()}
    want = {}
    for doc in pq.read_table(f"{folder}/rate_feed.parquet").to_pylist():
        want[doc["ingest_seq"]] = xml_quotes(doc["body"])[0] if doc["feed"] == "xml" else json_quotes(doc["body"])[0]
    assert got == want
