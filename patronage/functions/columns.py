"""Scalar Column helpers.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Money is summed as a fixed-point decimal so that totals do not depend on
#: the order rows arrive in. A number too large for it is an error, never a zero.
MONEY = T.DecimalType(28, 6)

#: A decimal number with an optional sign: "12", "-3.5", "+.25", "7.".
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Text with leading and trailing white space removed."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def lowered(c: Column | str) -> Column:
    """Lower case letter by letter: a capital sigma is lowered alike wherever it stands in a word."""
    return F.lower(F.replace(_col(c), F.lit("\u03a3"), F.lit("\u03c3")))


def parse_amount(c: Column | str, default: float | None = 0.0,
                 source_type: T.DataType | None = None) -> Column:
    """Money amount as a decimal.

    Text is trimmed and must be a plain decimal number (``NaN``, ``abc``,
    ``12,50``, ``1.2.3`` and empty text are not); anything else, and null,
    becomes ``default``. Numeric input only has NaN and null replaced.
    """
    c = _col(c)
    fallback = F.lit(None).cast(MONEY) if default is None else F.lit(default).cast(MONEY)
    if source_type is not None and not isinstance(source_type, T.StringType):
        as_double = c.cast("double")
        valid = as_double.isNotNull() & ~F.isnan(as_double)
        return F.when(valid, as_double.cast(MONEY)).otherwise(fallback)
    text = trimmed(c)
    parsed = F.when(text.rlike(DECIMAL_TEXT), text.cast(MONEY))
    return F.coalesce(parsed, fallback)


def money_sum(c: Column | str) -> Column:
    """Exact sum of a money column, returned as a double."""
    return F.sum(_col(c).cast(MONEY)).cast("double")


def day_diff(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed 24-hour periods from ``start`` to ``end``, floored.

    23:00 to 01:00 the next day is 0 days, unlike ``datediff``. Works on
    zone-less timestamps without consulting the session time zone.
    """
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    day = F.lit(MICROS_PER_DAY)
    return ((micros - F.pmod(micros, day)) / day).cast("long")


def month_start(c: Column | str) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(_col(c), "MM")


def minute_start(c: Column | str) -> Column:
    """A zone-less timestamp truncated to the start of its minute."""
    c = _col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c),
                                F.hour(c), F.minute(c), F.lit(0))


def key_hash(key: Column | str, seed: int | str = 42) -> Column:
    """Seeded uniform number in [0, 1) from a key.

    The first 8 hex digits of ``md5('<seed>:<key>')`` read as an integer and
    divided by 2^32. It depends only on the key, so a split or a sample made
    with it is the same however the data is partitioned.
    """
    text = F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("long") / F.lit(4294967296.0)


def round_half_even(c: Column | str, places: int = 3) -> Column:
    """Round to ``places`` decimals, ties to even on the scaled value."""
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def text_or(c: Column | str, default: str) -> Column:
    return F.coalesce(_col(c), F.lit(default))


def number_or_zero(c: Column | str) -> Column:
    """A value as double, with null, NaN and non-numbers as 0."""
    as_double = _col(c).try_cast("double")
    return F.coalesce(F.nanvl(as_double, F.lit(0.0)), F.lit(0.0))
