"""Column rules that turn landed text into typed values.

Each function maps a text Column to a typed Column using only built-in Spark
expressions, so cleaning stays inside whole-stage code generation.  Every rule
returns null for empty, ``NaN`` or unparseable text instead of failing, which
keeps the rules correct with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..model import STATE_ALIASES

DMS_PATTERN = r"^([0-9]{2})([0-9]{2})([0-9]{2})([NSEW])$"


def _finite(x: Column) -> Column:
    """Null out NaN and infinities, which compare as large numbers in Spark."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


_DIGITS = "0123456789"


def _shaped(text: Column, length: int, separators: dict[int, str]) -> Column:
    """Text of exactly ``length`` characters: the given separators at their 1-based
    positions and digits everywhere else (a cheaper equivalent of an anchored pattern)."""
    cond = F.length(text) == length
    for pos, sep in separators.items():
        cond = cond & (F.substring(text, pos, 1) == F.lit(sep))
    only_seps = "".join(separators[p] for p in sorted(separators))
    return cond & (F.translate(text, _DIGITS, "") == F.lit(only_seps))


def parse_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text to a date; impossible dates such as 2023-02-30 give null."""
    return F.when(_shaped(text, 10, {5: "-", 8: "-"}), text.try_cast("date"))


def canonical_state(text: Column, aliases: dict[str, str] = STATE_ALIASES) -> Column:
    """Map landed province spellings to their clean name; other values pass through."""
    expr = text
    for raw, clean in aliases.items():
        expr = F.when(text == F.lit(raw), F.lit(clean)).otherwise(expr)
    return expr


def parse_number(text: Column) -> Column:
    """Text with a decimal point or comma to a finite double, or null.

    Type suffixes and hexadecimal numbers (``12d``, ``0x1p3``), which the cast would take, give null.
    """
    return _finite(F.translate(text, ",dDfFxXpP", "." + "_" * 8).try_cast("double"))


def parse_int(text: Column) -> Column:
    """Text to an int, truncating any fraction toward zero ('12.7' gives 12)."""
    return parse_number(text).try_cast("int")


def parse_decimal(text: Column) -> Column:
    """Decimal-comma text to a double rounded to one place ('-3,4' gives -3.4)."""
    return F.round(parse_number(text), 1)


def parse_precipitation(text: Column) -> Column:
    """Precipitation: 'Ip' (trace) is 0.0, 'Acum' (accumulated) is null, else a decimal."""
    return (F.when(text == F.lit("Ip"), F.lit(0.0))
            .when(text == F.lit("Acum"), F.lit(None).cast("double"))
            .otherwise(parse_decimal(text)))


def parse_wind_dir(text: Column) -> Column:
    """Wind direction in tens of degrees; the sentinels 88 and 99 are null, commas are dropped."""
    return F.when(text.isin("88", "99"), F.lit(None).cast("int")).otherwise(
        parse_int(F.translate(text, ",", "")))


def parse_clock(date: Column, text: Column) -> Column:
    """The row's date plus an ``HH:MM`` clock time as a timestamp without time zone.

    'Varias' (several times), hours outside 00-23 and any other text give null.
    """
    hours = F.substring(text, 1, 2).try_cast("int")
    minutes = F.substring(text, 4, 2).try_cast("int")
    valid = _shaped(text, 5, {3: ":"}) & (hours <= 23) & (minutes <= 59) & date.isNotNull()
    return F.when(valid, date.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hours, minutes, F.lit(0)))


def dms_to_decimal(text: Column) -> Column:
    """``DDMMSS`` plus a hemisphere letter to signed decimal degrees, six places.

    '402443N' gives 40.411944 and '034041W' gives -3.678056; anything that is not six
    digits and one of N, S, E, W gives null.
    """
    ok = text.rlike(DMS_PATTERN)
    deg = F.regexp_extract(text, DMS_PATTERN, 1).cast("double")
    minutes = F.regexp_extract(text, DMS_PATTERN, 2).cast("double")
    seconds = F.regexp_extract(text, DMS_PATTERN, 3).cast("double")
    hemi = F.regexp_extract(text, DMS_PATTERN, 4)
    value = F.round(deg + minutes / 60.0 + seconds / 3600.0, 6)
    return F.when(ok, F.when(hemi.isin("S", "W"), -value).otherwise(value))


def half_up_tenths(x: Column) -> Column:
    """``floor(10x + 0.5)`` as a long: tenths rounded half upward (-2.25 gives -22)."""
    return F.floor(_finite(x) * 10.0 + 0.5)


def tenths_text(tenths: Column) -> Column:
    """Integer tenths to one-decimal text with a decimal comma (-22 gives '-2,2')."""
    a = F.abs(tenths)
    sign = F.when(tenths < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(tenths.isNotNull(),
                  F.concat(sign, (a / 10).cast("long").cast("string"), F.lit(","),
                           (a % 10).cast("string")))


def wind_dir_text(degrees: Column) -> Column:
    """Degrees to tens of degrees in at least two digits (44 gives '04', 999 gives '100')."""
    tens = half_up_int_text(degrees / 10.0)
    return F.when(F.length(tens) < 2, F.lpad(tens, 2, "0")).otherwise(tens)


def half_up_int_text(x: Column) -> Column:
    """``floor(x + 0.5)`` as integer text ('55.5' gives '56')."""
    return F.floor(_finite(x) + 0.5).cast("string")


def strip_dms_extra(text: Column) -> Column:
    """Drop the three digits before the final hemisphere letter ('365007123N' gives '365007N')."""
    return F.regexp_replace(text, r"[0-9]{3}([NSEW])$", "$1")
