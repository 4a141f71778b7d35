"""Parsing and checking of landed exchange-rate feed documents.

Two feeds land documents in ``rate_feed``: historical XML sheets requested per date and daily JSON
snapshots. Each document is parsed in place with ``from_xml`` / ``from_json`` / ``try_parse_json``
under a declared schema, and every per-document check is an array expression on the document's own
row, so classifying documents needs no shuffle. Only quotes of accepted documents are exploded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kursmart.functions.dates import offset_timestamp_date
from kursmart.functions.numbers import parse_decimal_comma, parse_int
from kursmart.functions.text import decode_xml_document

DEFAULT_CODES = ("USD", "EUR")

# Reject reasons, in the order the checks apply.
REASONS = ("malformed", "bad_date", "missing_code", "missing_currency", "bad_number")

# Only the three fields the loads read are declared; attributes and other children are ignored.
XML_SCHEMA = "Valute ARRAY<STRUCT<CharCode: STRING, Nominal: STRING, Value: STRING>>, _corrupt_record STRING"
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    # Keep " USD " and " 1 " as written: codes must match exactly.
    "ignoreSurroundingSpaces": "false",
}

# A number outside strings, and what stands between it and the one before.
_JSON_NUMBER = r"""\G((?:[^"0-9\-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+\-]*+)"""

_VARIANT_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def feed_payloads(rate_feed: DataFrame) -> DataFrame:
    """``rate_feed`` with the body decoded to text: XML by its prolog's charset, JSON as UTF-8."""
    payload = F.when(F.col("feed") == "xml", decode_xml_document(F.col("body"))).otherwise(
        F.col("body").cast("string")
    )
    return rate_feed.select("ingest_seq", "feed", "request_date", "landed_at", payload.alias("payload"))


# ---------------------------------------------------------------------------------------------- XML


# What an XML document may hold beside tags and text: comments, processing instructions other than
# the declaration, and literal sections. The latter count as text.
_XML_ASIDES = r"(?s)<!--.*?-->|<\?(?![xX][mM][lL]\s).*?\?>"
_XML_LITERALS = r"(?s)<!\[CDATA\[.*?\]\]>"
_QUOTED = r""""[^"]*+"|'[^']*+'"""
_XML_PROLOG = rf"""^\s*(?:<\?xml\s[^>]*>)?\s*(?:<!DOCTYPE(?:[^\["'>]++|{_QUOTED})*+(?:\[(?:[^\]"']++|{_QUOTED})*+\]\s*)?>)?"""
_XML_TAG = rf"""<(?:[^<>"']++|{_QUOTED})*+>"""


def _has_single_root(payload: Column) -> Column:
    """Whether a document consists of one element, with no text or element after its end.

    The parser stops at the end of the first element, so the tags are counted as well: the first one
    opened must be closed by the last one. It expects a document whose first element is well-formed.
    """
    content = F.regexp_replace(F.regexp_replace(payload, _XML_ASIDES, ""), _XML_LITERALS, "text")
    content = F.regexp_replace(content, _XML_PROLOG, "")
    tags = F.regexp_extract_all(content, F.lit(_XML_TAG), F.lit(0))

    def step(depth: Column, tag: Column) -> Column:  # -1: the root has ended, -2: and something followed
        after = F.when(tag.startswith("</"), depth - 1).when(tag.endswith("/>"), depth).otherwise(depth + 1)
        return F.when(depth < 0, F.lit(-2)).when(after == 0, F.lit(-1)).otherwise(after)

    return F.regexp_like(content, F.lit(r"(?s)^\s*<.*>\s*$")) & (F.aggregate(tags, F.lit(0), step) == -1)


def xml_documents(payloads: DataFrame) -> DataFrame:
    """One row per XML document with its parsed ``entries`` array and a ``malformed`` flag."""
    parsed = F.from_xml(F.col("payload"), XML_SCHEMA, XML_OPTIONS)
    return (
        payloads.filter(F.col("feed") == "xml")
        .withColumn("_doc", parsed)
        .select(
            "ingest_seq",
            "request_date",
            "landed_at",
            "payload",
            (F.col("_doc._corrupt_record").isNotNull() | ~_has_single_root(F.col("payload"))).alias("malformed"),
            F.col("_doc.Valute").alias("entries"),
        )
    )


def xml_rates_extract(payloads: DataFrame) -> DataFrame:
    """One raw row per direct ``Valute`` child, position counted from 0 in document order.

    A well-formed document without entries keeps one row with ``position`` NULL; a document that is
    not well-formed keeps one row flagged ``malformed``. ``rate_date`` is the requested date.
    """
    docs = xml_documents(payloads)
    return docs.select(
        "ingest_seq",
        "request_date",
        F.col("request_date").alias("rate_date"),
        "malformed",
        F.posexplode_outer(F.when(~F.col("malformed"), F.col("entries"))).alias("position", "entry"),
    ).select(
        "ingest_seq",
        "request_date",
        "rate_date",
        "malformed",
        F.col("position").cast("int").alias("position"),
        F.col("entry.CharCode").alias("currency_code"),
        F.col("entry.Nominal").alias("raw_nominal"),
        F.col("entry.Value").alias("raw_value"),
    )


def currency_filter(quotes: DataFrame, codes: Sequence[str] = DEFAULT_CODES) -> DataFrame:
    """Entries whose code is exactly one of ``codes``: no trimming, no case folding."""
    return quotes.filter(F.col("currency_code").isin(list(codes)))


def rate_normalize(quotes: DataFrame) -> DataFrame:
    """Adds typed ``nominal`` and ``rate_value``; text that is not a number becomes NULL."""
    return quotes.withColumns(
        {"nominal": parse_int(F.col("raw_nominal")), "rate_value": parse_decimal_comma(F.col("raw_value"))}
    )


def _xml_reason(codes: Sequence[str]) -> Column:
    wanted = F.array(*[F.lit(c) for c in codes])
    entries = F.coalesce(F.col("entries"), F.array())
    missing_code = F.exists(entries, lambda e: e["CharCode"].isNull())
    bad_number = F.exists(
        entries,
        lambda e: F.array_contains(wanted, e["CharCode"])
        & (parse_int(e["Nominal"]).isNull() | parse_decimal_comma(e["Value"]).isNull()),
    )
    return (
        F.when(F.col("malformed"), F.lit("malformed"))
        .when(missing_code, F.lit("missing_code"))
        .when(bad_number, F.lit("bad_number"))
    )


def xml_checked(payloads: DataFrame, codes: Sequence[str] = DEFAULT_CODES) -> DataFrame:
    """XML documents with ``reason``: NULL when accepted, else the first failing check."""
    return xml_documents(payloads).withColumn("reason", _xml_reason(codes))


def xml_quotes(checked: DataFrame, codes: Sequence[str] = DEFAULT_CODES) -> DataFrame:
    """Typed quotes of accepted XML documents: each wanted entry, dated by the requested date."""
    accepted = checked.filter(F.col("reason").isNull())
    return (
        accepted.select(
            "ingest_seq",
            F.col("request_date").alias("rate_date"),
            F.posexplode(F.col("entries")).alias("position", "e"),
        )
        .filter(F.col("e.CharCode").isin(list(codes)))
        .select(
            "ingest_seq",
            F.col("position").cast("int").alias("position"),
            "rate_date",
            F.col("e.CharCode").alias("currency_code"),
            parse_int(F.col("e.Nominal")).alias("nominal"),
            parse_decimal_comma(F.col("e.Value")).alias("rate_value"),
        )
    )


# --------------------------------------------------------------------------------------------- JSON


def _json_schema(codes: Sequence[str]) -> str:
    members = ", ".join(f"`{c}`: STRUCT<Nominal: STRING, Value: STRING>" for c in codes)
    return f"Date STRING, Valute STRUCT<{members}>"


def json_documents(payloads: DataFrame, codes: Sequence[str] = DEFAULT_CODES) -> DataFrame:
    """One row per JSON snapshot with one struct per wanted code in ``quotes``.

    ``from_json`` gives each member's text exactly (a number as written, a string's content);
    ``try_parse_json`` gives its JSON type, which tells the integer 1 from 1.0 and from "1".
    """
    # numbers become strings first, since the parser would write 73.70 as 73.7
    text = F.from_json(F.regexp_replace("payload", _JSON_NUMBER, '$1"$2"'), _json_schema(codes), {"mode": "PERMISSIVE"})
    # The parser passes over what follows a value. In a list, a last item that no payload can hold shows
    # that the payload is one value and was read to its end.
    end = F.md5(F.col("payload").cast("binary"))
    items = F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit(',"'), end, F.lit('"]')))
    variant = F.when(F.try_variant_get(items, "$[1]", "string") == end, F.try_variant_get(items, "$[0]", "variant"))

    def member(code: str) -> Column:
        path = f"$.Valute.{code}"
        node = F.try_variant_get(F.col("_v"), path, "variant")
        nominal_type = F.schema_of_variant(F.try_variant_get(F.col("_v"), f"{path}.Nominal", "variant"))
        value_type = F.schema_of_variant(F.try_variant_get(F.col("_v"), f"{path}.Value", "variant"))
        raw_nominal = F.col("_t.Valute").getField(code).getField("Nominal")
        raw_value = F.col("_t.Valute").getField(code).getField("Value")
        nominal_is_int = nominal_type.isin(*_VARIANT_INTEGER_TYPES) | (
            nominal_type.startswith("DECIMAL") & F.regexp_like(raw_nominal, F.lit(r"^-?[0-9]+$"))
        )
        value_is_number = value_type.isin(*_VARIANT_INTEGER_TYPES, "DOUBLE", "FLOAT") | value_type.startswith("DECIMAL")
        return F.struct(
            F.lit(code).alias("currency_code"),
            node.isNotNull().alias("present"),
            raw_nominal.alias("raw_nominal"),
            raw_value.alias("raw_value"),
            F.when(nominal_is_int, raw_nominal.try_cast("int")).alias("nominal"),
            F.when(value_is_number, raw_value.try_cast("decimal(38,18)").try_cast("decimal(12,4)")).alias("rate_value"),
        )

    is_object = F.coalesce(F.schema_of_variant(F.col("_v")).startswith("OBJECT"), F.lit(False))
    return (
        payloads.filter(F.col("feed") == "json")
        .withColumns({"_t": text, "_v": variant})
        .select(
            "ingest_seq",
            "request_date",
            "landed_at",
            "payload",
            (~is_object).alias("malformed"),
            F.when(is_object, F.try_variant_get(F.col("_v"), "$.Date", "string")).alias("date_text"),
            F.array(*[member(c) for c in codes]).alias("quotes"),
        )
        .withColumn("rate_date", F.when(~F.col("malformed"), offset_timestamp_date(F.col("date_text"))))
    )


def json_rates_extract(payloads: DataFrame, codes: Sequence[str] = DEFAULT_CODES) -> DataFrame:
    """One raw row per JSON snapshot and wanted code, flagging absent codes and unusable dates."""
    docs = json_documents(payloads, codes)
    ok = ~F.col("malformed")
    return docs.select(
        "ingest_seq", "malformed", "date_text", "rate_date", F.explode("quotes").alias("q")
    ).select(
        "ingest_seq",
        F.col("q.currency_code").alias("currency_code"),
        "malformed",
        "date_text",
        "rate_date",
        F.when(ok, F.col("q.present")).alias("present"),
        F.when(ok, F.col("q.raw_nominal")).alias("raw_nominal"),
        F.when(ok, F.col("q.raw_value")).alias("raw_value"),
    )


def _json_reason() -> Column:
    quotes = F.col("quotes")
    missing = F.exists(quotes, lambda q: ~q["present"])
    bad_number = F.exists(quotes, lambda q: q["nominal"].isNull() | q["rate_value"].isNull())
    return (
        F.when(F.col("malformed"), F.lit("malformed"))
        .when(F.col("rate_date").isNull(), F.lit("bad_date"))
        .when(missing, F.lit("missing_currency"))
        .when(bad_number, F.lit("bad_number"))
    )


def json_checked(payloads: DataFrame, codes: Sequence[str] = DEFAULT_CODES) -> DataFrame:
    """JSON snapshots with ``reason``: NULL when accepted, else the first failing check."""
    return json_documents(payloads, codes).withColumn("reason", _json_reason())


def json_quotes(checked: DataFrame) -> DataFrame:
    """Typed quotes of accepted JSON snapshots: one per wanted code, dated by the snapshot."""
    accepted = checked.filter(F.col("reason").isNull())
    return accepted.select("ingest_seq", "rate_date", "landed_at", F.explode("quotes").alias("q")).select(
        "ingest_seq",
        "rate_date",
        "landed_at",
        F.col("q.currency_code").alias("currency_code"),
        F.col("q.nominal").alias("nominal"),
        F.col("q.rate_value").alias("rate_value"),
    )


# ---------------------------------------------------------------------------------------- Quarantine


def feed_quarantine(rate_feed: DataFrame, codes: Sequence[str] = DEFAULT_CODES) -> DataFrame:
    """Every landed document of both feeds with the reason it is set aside, NULL when accepted."""
    payloads = feed_payloads(rate_feed)
    xml = xml_checked(payloads, codes).select("ingest_seq", F.lit("xml").alias("feed"), "request_date", "reason")
    js = json_checked(payloads, codes).select("ingest_seq", F.lit("json").alias("feed"), "request_date", "reason")
    return xml.unionByName(js)


def rejects_of(checked: DataFrame, feed: str) -> DataFrame:
    """Rejected documents of one feed: ingest_seq, feed, request_date, payload, reason."""
    return checked.filter(F.col("reason").isNotNull()).select(
        "ingest_seq", F.lit(feed).alias("feed"), "request_date", "payload", "reason"
    )
