"""Number parsing from text that must never fail a job: a bad value becomes NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _stripped(text: Column) -> Column:
    """Without white space around it, no-break spaces included."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def parse_int(text: Column) -> Column:
    """A base-10 integer with optional sign and surrounding white space; NULL otherwise or on overflow."""
    return F.when(F.regexp_like(_stripped(text), F.lit(_INT_TEXT)), _stripped(text).try_cast("int"))


def parse_decimal_comma(text: Column, precision: int = 12, scale: int = 4) -> Column:
    """A plain decimal whose comma is the decimal mark, rounded half-up to ``scale`` places.

    NULL when the text is not such a number or does not fit ``decimal(precision, scale)``.
    """
    dotted = F.replace(_stripped(text), F.lit(","), F.lit("."))
    return F.when(
        F.regexp_like(dotted, F.lit(_DECIMAL_TEXT)),
        dotted.try_cast("decimal(38,18)").try_cast(f"decimal({precision},{scale})"),
    )


def parse_whole_number(text: Column) -> Column:
    """A count typed by hand: trimmed, comma or point as decimal mark, kept only when whole.

    ``'1'``, ``'1 '`` and ``'1,0'`` give 1; ``'1,5'`` and words give NULL.
    """
    stripped = F.replace(_stripped(text), F.lit(","), F.lit("."))
    value = F.when(F.regexp_like(stripped, F.lit(r"^[+-]?[0-9]+(\.[0-9]+)?$")), stripped.try_cast("decimal(38,10)"))
    return F.when(value == F.floor(value), value.try_cast("int"))


def round_half_up_money(amount: Column, nominal: Column) -> Column:
    """``amount / nominal`` rounded half-up to 2 places; NULL for a nominal of zero.

    ``amount`` carries at most 6 decimal places, so a quotient kept to 11 places cannot round across
    a half-cent boundary for any nominal below two hundred thousand; feeds quote up to ten thousand.
    """
    return F.round(F.try_divide(amount, nominal.cast("decimal(10,0)")), 2).cast("decimal(18,2)")
