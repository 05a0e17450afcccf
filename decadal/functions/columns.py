"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BIG = "decimal(38,0)"

# Text that reads as a whole number: optional sign, then digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def col_(c: Column | str) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def rounded_quotient(num: Column | str, den: Column | str, digits: int = 1) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` decimals, exactly.

    In units of ``10**-digits`` the quotient is ``n / d`` with
    ``n = num * 10**digits``; rounding half away from zero is
    ``sign * floor((2 |n| + |d|) / (2 |d|))``, done in decimal(38,0) integer
    arithmetic. Adding zero turns a negative zero into zero. Decimal division would round the quotient before the final
    rounding and could turn 1.04999996 into 1.1. Null when ``den`` is 0 or null.
    """
    scale = 10**digits
    n = col_(num).cast(_BIG) * F.lit(scale)
    d = col_(den).cast(_BIG)
    top = F.lit(2) * F.abs(n) + F.abs(d)
    bottom = F.lit(2) * F.abs(d)
    # top - (top mod bottom) is a multiple of bottom, so this division is exact
    q = (top - F.pmod(top, bottom)) / bottom
    return F.when(d != 0, F.signum(n) * F.signum(d) * q.cast("double") / F.lit(float(scale)) + F.lit(0.0))


def pct_change(x: Column | str, y: Column | str) -> Column:
    """``(y - x) / x * 100`` rounded half away from zero to one decimal; null if ``x`` is 0."""
    x, y = col_(x), col_(y)
    return rounded_quotient((y.cast(_BIG) - x.cast(_BIG)) * F.lit(100), x)


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double; null when either is null or ``den`` is 0."""
    num, den = col_(num), col_(den)
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def to_bigint(text: Column | str) -> Column:
    """Whole-number text (after trimming) as bigint; anything else is null.

    ``try_cast`` to an integral type accepts exactly an optional sign and
    ASCII digits (``INTEGER_TEXT``) that fit, in every session mode, so no
    regular expression is evaluated per row.
    """
    return F.trim(col_(text)).try_cast("bigint")


def member_period(member: Column | str) -> Column:
    """Period of a raw archive member: 2000 for ``.upl``, else the year before ``.pl`` or ``.npl``.

    Plain string functions rather than a regular expression: the period is
    read by every field of a parsed line, and filters on parsed fields repeat
    it, so it must be cheap.
    """
    m = col_(member)
    national = m.endswith(".npl")
    year = F.when(national, F.substring(m, -8, 4)).otherwise(F.substring(m, -7, 4)).try_cast("int")
    year = F.when(year.between(1000, 9999), year)
    return F.when(m.endswith(".upl"), F.lit(2000)).when(national | m.endswith(".pl"), year).cast("int")


def clean_field_name(name: Column | str) -> Column:
    """Layout field name without a leading byte-order mark or trailing CR."""
    return F.regexp_replace(col_(name), "^\ufeff|\r$", "")


def seven_digits(number: Column | str) -> Column:
    """A record number as text with leading zeros, of seven digits or as many as it has."""
    text = col_(number).cast("string")
    return F.lpad(text, F.greatest(F.length(text), F.lit(7)), "0")
