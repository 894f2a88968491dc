"""Parsing and rounding rules for the dirty text columns.

All rules are plain Spark expressions, so they stay inside whole-stage codegen.
Every text-to-number step uses ``try_cast``: with ANSI mode on, a plain cast
raises on the first bad value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def num(c) -> Column:
    """NUM(t): the text read as a double, or null when it is not a number.

    Spark's string-to-double cast already trims outer white space and reads a
    signed decimal with optional fraction, exponent and d/D/f/F suffix, plus
    NaN and infinities (``' 7 '``, ``'1e3'``, ``'1d'``, ``'NaN'``, ``'-Inf'``),
    and rejects ``'Na'``, ``'Units_7'``, ``'1_000'`` and empty text. The only
    extra form it accepts is a hexadecimal float (``'0x1p3'``), excluded here
    by its ``x``. One cheap expression, no regular expression per row.
    """
    c = _col(c)
    return F.when(~F.lower(c).contains("x"), c.try_cast("double"))


def whole_int(c) -> Column:
    """The text read as an optionally signed whole number in 32-bit range, else null.

    Spark's ANSI string-to-int cast trims outer white space and rejects a
    fraction ('202134.0'), letters and overflow.
    """
    return _col(c).try_cast("int")


def week_code(c) -> Column:
    """Integer fiscal week code W: the whole number, 0 when invalid or null."""
    return F.coalesce(whole_int(c), F.lit(0))


def week_year(w) -> Column:
    """Year part of a YYYYWW code, truncating toward zero."""
    w = _col(w)
    return (w / 100).cast("int")


def week_number(w) -> Column:
    """Week part of a YYYYWW code."""
    return (_col(w) % 100).cast("int")


def is_real_week(w) -> Column:
    """True when W names a real week: four-digit year and week 1..53."""
    w = _col(w)
    y = week_year(w)
    n = week_number(w)
    return y.between(1000, 9999) & n.between(1, 53)


def round2(c) -> Column:
    """Round to 2 places, half away from zero on the shortest decimal form."""
    return F.round(_col(c), 2)


def digits(c) -> Column:
    """All ASCII digits of the text joined and read as a double; null when none."""
    d = F.regexp_replace(_col(c), "[^0-9]", "")
    return F.when(F.length(d) > 0, d.try_cast("double"))
