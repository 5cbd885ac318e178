"""Strict parsers for reading text: exactly the accepted number grammars.

Spark's casts are more lenient than these grammars (they trim spaces
before integers and accept ``nan`` or ``inf``), so every cast here is guarded
by the exact grammar first. Both parsers return null for bad text; they never
raise, so a caller decides whether bad text fails a job or is quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A status: optional sign and ASCII decimal digits, nothing else, no spaces.
STATUS_PATTERN = r"^[+-]?[0-9]+\z"

# A value, after trimming characters up to U+0020 at both ends: optional sign,
# then NaN or Infinity (exact case), or a decimal number with optional point
# and exponent, or a hexadecimal significand with a binary exponent; decimal
# and hexadecimal forms take one optional f, F, d or D suffix.
VALUE_PATTERN = (
    r"^[+-]?(?:NaN|Infinity|(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|0[xX](?:[0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)\z"
)

# Characters up to U+0020 that are stripped from both ends of value text.
_EDGE_CONTROL = "".join(map(chr, range(0x21)))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_status(text: Column | str) -> Column:
    """32-bit integer status, or null when the text is not a plain integer."""
    t = _col(text)
    return F.when(t.rlike(STATUS_PATTERN), t.try_cast("int"))


def value_text(text: Column | str) -> Column:
    """Value text with leading and trailing control characters and spaces removed."""
    return F.btrim(_col(text), F.lit(_EDGE_CONTROL))


def parse_value(text: Column | str) -> Column:
    """Double value, or null when the text is not a number in the accepted grammar.

    Out-of-range magnitudes become infinity and tiny ones round to zero.
    """
    t = value_text(text)
    return F.when(t.rlike(VALUE_PATTERN), t.try_cast("double"))


def is_status(text: Column | str) -> Column:
    """True when the text parses as a status (false for null)."""
    return F.coalesce(parse_status(text).isNotNull(), F.lit(False))


def is_value(text: Column | str) -> Column:
    """True when the text parses as a value (false for null)."""
    return F.coalesce(parse_value(text).isNotNull(), F.lit(False))


def is_finite(x: Column | str) -> Column:
    """True for a double that is neither NaN nor infinite (false for null)."""
    c = _col(x)
    return F.coalesce(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), F.lit(False))
