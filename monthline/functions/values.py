"""Parsing, rounding and display expressions.

Under ANSI mode a single bad cast or zero divisor would fail a whole job, so
every conversion here is a ``try_`` form or is guarded, and bad input turns
into NULL or a status value instead of an exception.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
_EDGE_SPACE = r"^[\t\n\x0B\f\r ]+|[\t\n\x0B\f\r ]+$"

# A plain decimal numeral: optional sign, digits with an optional point and
# fraction (or a point and fraction alone), and an optional exponent.
NUMERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An ISO calendar date written with exactly ten characters.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

STORED_DECIMAL = "decimal(12,4)"
YOY_DECIMAL = "decimal(20,2)"


def trim_ascii_space(text: Column) -> Column:
    return F.regexp_replace(text, _EDGE_SPACE, "")


def numeral_to_double(text: Column) -> Column:
    """Text to double when it is a plain numeral, else NULL.

    The missing marker ``"."``, ``""``, ``"NaN"``, ``"inf"``, ``"1d"``,
    ``"12,5"`` and a Unicode minus all give NULL; the row itself is kept.  The
    pattern check matters because Spark's own cast accepts ``NaN``,
    ``Infinity`` and a trailing ``d``.
    """
    trimmed = trim_ascii_space(text)
    return F.when(trimmed.rlike(NUMERAL), trimmed.try_cast("double"))


def date_status(text: Column) -> Column:
    """``missing`` for null or empty text, ``ok`` for a real yyyy-MM-dd date, else ``malformed``."""
    return (
        F.when(text.isNull() | (text == F.lit("")), F.lit("missing"))
        .when(text.rlike(ISO_DATE) & F.try_to_date(text, "yyyy-MM-dd").isNotNull(), F.lit("ok"))
        .otherwise(F.lit("malformed"))
    )


def iso_date(text: Column) -> Column:
    """The date named by ISO text, NULL unless :func:`date_status` is ``ok``."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def to_storage_decimal(value: Column) -> Column:
    """Round a double to the stored ``DECIMAL(12,4)``, half away from zero; NULL on overflow.

    Spark converts a double through its shortest decimal text, so 1.23455
    becomes 1.2346 as a database would store it.
    """
    return value.try_cast(STORED_DECIMAL)


def pct_change_exact(value: Column, base: Column) -> Column:
    """``(value / base - 1) * 100`` on decimals, rounded to 2 places half away from zero.

    Written as ``value * 100 / base - 100`` so that only one rounding (at the
    17th decimal of the quotient) happens before the final one.  A zero or
    missing base gives NULL.
    """
    ratio = F.try_divide(value * F.lit(100), F.nullif(base, F.lit(0)))
    return F.round(ratio - F.lit(100), 2).try_cast(YOY_DECIMAL)


def round_half_even(x: Column, places: int) -> Column:
    """Round a double to ``places`` decimals with ties to even, as NumPy does."""
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def pct_change_float(value: Column, base: Column) -> Column:
    """``(value / base - 1) * 100`` in doubles, rounded to 2 places, ties to even.

    A zero or missing base gives NULL rather than infinity.
    """
    v = value.cast("double")
    b = base.cast("double")
    x = (v / b - F.lit(1.0)) * F.lit(100.0)
    return F.when(b.isNotNull() & (b != F.lit(0.0)) & v.isNotNull(), round_half_even(x, 2))


def to_flag(value: Column) -> Column:
    """A flag cell rounded half away from zero to a small integer."""
    return F.round(value, 0).try_cast("smallint")


def percent_label(value: Column, places: int) -> Column:
    """``3.63%`` style label, rounding ties away from zero; NULL for NULL."""
    rounded = F.round(value.cast("decimal(38,10)"), places).cast(f"decimal(38,{places})")
    return F.when(value.isNotNull(), F.concat(rounded.cast("string"), F.lit("%")))


def month_label_full(d: Column) -> Column:
    """``May 2026``."""
    return F.date_format(d, "MMMM yyyy")


def month_label_short(d: Column) -> Column:
    """``Apr 2026``."""
    return F.date_format(d, "MMM yyyy")


def day_after_text(d: Column) -> Column:
    """The day after ``d`` as ISO text (the resume point after a stored last date)."""
    return iso_text(F.date_add(d, 1))


def iso_text(d: Column) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    return F.date_format(d, "yyyy-MM-dd")
