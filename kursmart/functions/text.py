"""Text cleaning expressions: Unicode white space, blanks, labels and charsets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex with UNICODE_CHARACTER_CLASS: \s also matches tab, no-break space and the other
# Unicode spaces.
_WS_RUN = r"(?U)\s+"
_ALL_WS = r"(?U)^\s*$"


def collapse_spaces(c: Column) -> Column:
    """Every run of Unicode white space becomes one space, then the ends are trimmed."""
    return F.trim(F.regexp_replace(c, _WS_RUN, " "))


def is_blank(c: Column) -> Column:
    """True for an empty string or one made only of Unicode white space; NULL for NULL."""
    return F.regexp_like(c, F.lit(_ALL_WS))


def blank_to_null(c: Column) -> Column:
    """NULL for blank text, the value unchanged (untrimmed) otherwise."""
    return F.when(is_blank(c), F.lit(None).cast("string")).otherwise(c)


def normalize_label(c: Column) -> Column:
    """White-space runs to one space, trimmed, lower-cased by Unicode rules; empty becomes NULL."""
    return F.nullif(F.lower(collapse_spaces(c)), F.lit(""))


def clean_category(c: Column, missing: str = "(not set)") -> Column:
    """A normalized label, with ``missing`` for NULL or blank input."""
    return F.coalesce(normalize_label(c), F.lit(missing))


def strip_spaces(c: Column) -> Column:
    """Removes leading and trailing Unicode white space and keeps inner text as it is."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


# Windows-1251 is a single-byte charset: bytes 0x00-0x7F are ASCII and bytes 0x80-0xFF map to the
# characters below (derived from Python's cp1251 codec; the one unassigned byte, 0x98, becomes
# U+FFFD). Decoding the bytes as ISO-8859-1 and translating 0x80-0xFF through this table gives the
# same text as a windows-1251 decoder, using only built-in functions.
_HIGH_BYTES = bytes(range(0x80, 0x100))
LATIN1_HIGH = _HIGH_BYTES.decode("latin-1")
CP1251_HIGH = _HIGH_BYTES.decode("cp1251", errors="replace")


def decode_cp1251(binary: Column) -> Column:
    """Decodes windows-1251 bytes to text with built-in functions only."""
    return F.translate(F.decode(binary, "ISO-8859-1"), LATIN1_HIGH, CP1251_HIGH)


def xml_declared_charset(binary: Column) -> Column:
    """Lower-cased ``encoding`` of the XML prolog, or NULL when the document declares none."""
    found = F.regexp_extract(F.decode(binary, "ISO-8859-1"), r"^\s*<\?xml[^>]*?encoding\s*=\s*[\"']([A-Za-z0-9._:-]+)[\"']", 1)
    return F.nullif(F.lower(found), F.lit(""))


def decode_xml_document(binary: Column) -> Column:
    """Text of an XML document decoded by the charset its prolog declares (windows-1251 or UTF-8).

    UTF-8 is the default of XML, so a document without a declaration is read as UTF-8. A byte-order mark
    before the prolog is dropped. Bytes that are not valid UTF-8 never fail the job; they surface as
    replacement characters.
    """
    marked = F.substring(binary, 1, 3) == F.lit(bytes.fromhex("EFBBBF"))
    binary = F.when(marked, F.substring(binary, 4, 2**31 - 1)).otherwise(binary)
    charset = xml_declared_charset(binary)
    return F.when(charset.isin("windows-1251", "cp1251", "cp-1251", "x-cp1251"), decode_cp1251(binary)).otherwise(
        binary.cast("string")
    )
