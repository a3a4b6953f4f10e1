"""Strict parsing of landing-file text into typed values.

A value either parses exactly or yields NULL; callers tell a missing field (NULL or empty
text) from a bad one by checking ``text is not NULL and parsed is NULL``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"^[+-]?[0-9]+$"
DATE_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
TIMESTAMP_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])(\.[0-9]{3})?$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


WHITE_SPACE = " \t\n\x0b\x0c\r"


def strip_space(c: Column) -> Column:
    """Remove surrounding white space (blanks, tabs, line breaks, form feeds)."""
    return F.trim(c, F.lit(WHITE_SPACE))


def empty_to_null(c: Column) -> Column:
    """Trimmed text, with an empty field read as NULL."""
    s = strip_space(c)
    return F.when(s != "", s)


def parse_integer(c: Column, type_name: str = "int") -> Column:
    """Digits with an optional sign, in range for ``type_name``; anything else is NULL."""
    return F.when(c.rlike(INT_PATTERN), c.try_cast(type_name))


def parse_date(c: Column) -> Column:
    """``yyyy-MM-dd`` as a DATE; invalid calendar dates are NULL."""
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_timestamp_ntz(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.SSS]`` as a zone-free timestamp; invalid values are NULL.

    Built from the captured fields with ``try_make_timestamp_ntz``, so no session time
    zone takes part in the conversion.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(c, TIMESTAMP_PATTERN, i)

    seconds = F.concat(part(6), F.coalesce(F.when(part(7) != "", part(7)), F.lit(""))).cast("decimal(9,6)")
    return F.when(
        c.rlike(TIMESTAMP_PATTERN),
        F.try_make_timestamp_ntz(
            part(1).cast("int"),
            part(2).cast("int"),
            part(3).cast("int"),
            part(4).cast("int"),
            part(5).cast("int"),
            seconds,
        ),
    )


def parse_value(c: Column, type_name: str) -> Column:
    """Parse trimmed, non-empty text as ``type_name`` (int, bigint, date, timestamp_ntz, string)."""
    if type_name in ("int", "bigint"):
        return parse_integer(c, type_name)
    if type_name == "date":
        return parse_date(c)
    if type_name == "timestamp_ntz":
        return parse_timestamp_ntz(c)
    if type_name == "string":
        return c
    raise ValueError(f"unsupported landing type {type_name}")


def money_value(amount: Column) -> Column:
    """Money text rounded half away from zero to 2 places, as an exact decimal.

    NULL when the trimmed text is not a plain decimal number. The value is not yet
    limited to the target's 12 digits; see :func:`parse_amount`. The third decimal alone
    decides the rounding, so further ones are cut off before the text becomes a number.
    """
    s = strip_space(amount)
    deciding = F.regexp_extract(s, r"^[+-]?[0-9]*(\.[0-9]{0,3})?", 0)
    return F.when(s.rlike(DECIMAL_PATTERN), F.round(deciding.try_cast("decimal(38,3)"), 2))


def amount_fits(amount: Column) -> Column:
    """True when the money text parses and its rounded value is below 10^10 in magnitude."""
    v = money_value(amount)
    return v.isNotNull() & (F.abs(v) < F.lit(10**10))


def parse_amount(amount: Column) -> Column:
    """Money text as ``DECIMAL(12,2)``: NULL when it is not a number or does not fit."""
    return F.when(amount_fits(amount), money_value(amount).cast("decimal(12,2)"))


def amount_violation(amount: Column) -> Column:
    """True for non-NULL money text that fails to parse or to fit ``DECIMAL(12,2)``."""
    return amount.isNotNull() & ~amount_fits(amount)


def ntz_literal(value) -> Column:
    """A zone-free timestamp literal of a naive ``datetime``.

    Built from its text, so neither the Python process's nor the session's time zone
    takes part (a plain ``lit(datetime)`` is a zoned instant).
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
