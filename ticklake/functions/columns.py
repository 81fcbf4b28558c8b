"""Column expressions shared by the scans and operators.

All of them are plain Spark SQL expressions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The pipe character separates the fields of every text layout.
SEP = "|"

# Default marker that precedes the useful tail of a manifest path.
MANIFEST_MARKER = "NSE"

# Characters removed from both ends of a symbol or record: every code point
# up to and including U+0020 (space, tab, carriage return, other controls).
_EDGE_CONTROLS = r"^[\x00-\x20]+|[\x00-\x20]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str) -> Column:
    """Text after the last slash of a path."""
    return F.substring_index(_col(path), "/", -1)


def trade_date_from_path(path: Column | str) -> Column:
    """Trading date of a day file: the file name up to its first dot."""
    return F.substring_index(file_name(path), ".", 1)


def month_from_path(path: Column | str) -> Column:
    """Name of the directory just above the file (``Jan``, ``Feb``, ...)."""
    return F.substring_index(F.substring_index(_col(path), "/", -2), "/", 1)


def has_marker(line: Column | str, marker: str = MANIFEST_MARKER) -> Column:
    return F.instr(_col(line), marker) > 0


def marker_tail(line: Column | str, marker: str = MANIFEST_MARKER) -> Column:
    """Text after the last occurrence of ``marker``, kept verbatim."""
    return F.substring_index(_col(line), marker, -1)


def minute_bucket(trade_time: Column | str) -> Column:
    """``HH:mm`` of an ``HH:mm:ss`` time; 09:15:59 falls in 09:15."""
    return F.substring(_col(trade_time), 1, 5)


def trade_number(trade_id: Column | str) -> Column:
    """Trade id read as a whole number; null when it is not one."""
    return _col(trade_id).try_cast("bigint")


def strip_edge_controls(text: Column | str) -> Column:
    """Remove code points up to U+0020 at both ends; inner text is kept."""
    return F.regexp_replace(_col(text), _EDGE_CONTROLS, "")


def plain_decimal(x: Column | str) -> Column:
    """Shortest round-trip text of a double, in plain notation.

    Spark prints large and small doubles with an exponent (``1.2345678E7``);
    this shifts the decimal point so the text is ``12345678.0``. The result
    always has at least one digit after the point. Null stays null.
    """
    number = _col(x)
    short = (F.abs(number) >= 1e-3) & (F.abs(number) < 1e7)
    # Most numbers have no exponent, and the code for the others is too long to compile into the same task code.
    return F.when(short, number.cast("string")).otherwise(
        F.get(F.transform(F.array(number.cast("string")), _without_exponent), F.lit(0)))


def _without_exponent(s: Column) -> Column:
    """The text of a double in plain notation."""
    neg = s.startswith("-")
    body = F.when(neg, s.substr(F.lit(2), F.lit(1 << 20))).otherwise(s)
    has_exp = F.instr(body, "E") > 0
    mant = F.substring_index(body, "E", 1)
    exp = F.substring_index(body, "E", -1).cast("int")
    # "1.0E-4" has the placeholder fraction ".0"; its digits are just "1".
    digits = F.regexp_replace(F.regexp_replace(mant, r"\.0$", ""), r"\.", "")
    int_len = F.instr(mant, ".") - 1
    point = int_len + exp
    n = F.length(digits)
    big = F.lit(1 << 20)
    shifted = (
        F.when(point >= n, F.concat(F.rpad(digits, point, "0"), F.lit(".0")))
        .when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .otherwise(F.concat(digits.substr(F.lit(1), point), F.lit("."), digits.substr(point + 1, big)))
    )
    plain = F.when(has_exp, shifted).otherwise(body)
    return F.when(s.isNull(), F.lit(None)).otherwise(F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), plain))
