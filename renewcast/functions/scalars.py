"""Scalar column expressions used by the operators.

All are compositions of built-in Spark SQL functions, so they stay inside
whole-stage code generation.  ANSI mode is assumed: parsing and division use
the ``try_`` forms so bad input becomes NULL instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from renewcast import vocab

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000
_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
# 1970-01-05 was a Monday; weekday arithmetic counts days from it.
_MONDAY = "DATE'1970-01-05'"

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# ASCII information separators U+001C..U+001F.
_WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c) -> Column:
    """Remove leading and trailing white space of any kind (tabs, newlines, NBSP...)."""
    return F.regexp_replace(_col(c), rf"^{_WS}+|{_WS}+$", "")


def ts_to_micros(c) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), _col(c))


def micros_to_ts(c) -> Column:
    """Zone-less timestamp from microseconds since 1970-01-01."""
    return F.timestamp_add("MICROSECOND", _col(c).cast("long"), F.expr(_EPOCH))


def elapsed_micros(start, end) -> Column:
    """``end - start`` in microseconds (NULL if either is NULL)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def _floor_div(num: Column, den: int) -> Column:
    # Integer floor division that rounds toward minus infinity.
    return (num - F.pmod(num, F.lit(den))) / F.lit(den)


def whole_days(start, end) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, floored (end day excluded)."""
    return _floor_div(elapsed_micros(start, end), MICROS_PER_DAY).cast("long")


def age_at(event, birth) -> Column:
    """Age in years at ``event``: whole elapsed days floor-divided by 365."""
    return F.floor(whole_days(birth, event) / F.lit(365)).cast("long")


def weekday_count(start, end) -> Column:
    """Monday-to-Friday calendar dates from ``start`` to ``end``, both included; 0 if end < start."""

    def g(d: Column) -> Column:
        k = F.datediff(d, F.expr(_MONDAY))
        return F.lit(5) * F.floor(k / F.lit(7)) + F.least(F.pmod(k, F.lit(7)), F.lit(5))

    s = F.to_date(_col(start))
    e = F.to_date(_col(end))
    return F.greatest(g(F.date_add(e, 1)) - g(s), F.lit(0)).cast("long")


def entitled_days(plan, start, end, weekday_plans: Sequence[str] = vocab.WEEKDAY_PLANS) -> Column:
    """Weekdays for weekday-only plans, else whole elapsed days; NULL without both dates."""
    s, e = _col(start), _col(end)
    days = F.when(_col(plan).isin(*weekday_plans), weekday_count(s, e)).otherwise(whole_days(s, e))
    return F.when(s.isNotNull() & e.isNotNull(), days)


def clock_minutes(c) -> Column:
    """Minute of day of an ``H:MM``/``HH:MM`` clock string; NULL when unparsable.

    Valid text is one or two hour digits (0-23), a colon and two minute digits (00-59), nothing else.
    """
    c = _col(c)
    hours, minutes = F.substring_index(c, ":", 1).try_cast("int"), F.right(c, F.lit(2)).try_cast("int")
    return F.when(c.rlike(r"^([01]?[0-9]|2[0-3]):[0-5][0-9]\z"), hours * 60 + minutes)


def clock_duration(entry, exit_) -> Column:
    """Minutes between two clock strings, wrapping past midnight (23:30 to 00:30 is 60)."""
    return F.pmod(clock_minutes(exit_) - clock_minutes(entry), F.lit(1440)).cast("int")


def is_sentinel_exit(c, sentinel: str = vocab.SENTINEL_EXIT_CLOCK) -> Column:
    """True when the time of day is exactly the missed-exit stamp (no fraction)."""
    hour, minute, second = sentinel.split(":")
    same = ((F.hour(_col(c)) == int(hour)) & (F.minute(_col(c)) == int(minute))
            & (F.extract(F.lit("SECOND"), _col(c)) == F.lit(Decimal(second))))
    return F.coalesce(same, F.lit(False))


def fractional_hour(c) -> Column:
    """Hour of day plus minutes / 60; seconds are ignored."""
    c = _col(c)
    return F.hour(c) + F.minute(c) / F.lit(60.0)


def format_hour(c) -> Column:
    """Fractional hour as ``HH:MM``, truncating (10.999 gives 10:59)."""
    c = _col(c)
    hours = F.floor(c)
    minutes = F.floor((c - hours) * 60)
    return F.when(c.isNotNull(), F.format_string("%02d:%02d", hours.cast("int"), minutes.cast("int")))


# Left-closed daytime bands by integer hour: label, first hour, first hour after.
TIME_BANDS = (("6-11", 6, 11), ("11-15", 11, 15), ("15-19", 15, 19), ("19-23", 19, 23))
OUTSIDE_BANDS = "Outside Defined Intervals"


def time_band(hour) -> Column:
    """Band of the integer part of an hour; anything else, NULL too, is outside."""
    h = F.floor(_col(hour))
    expr = None
    for label, lo, hi in TIME_BANDS:
        cond = (h >= lo) & (h < hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(OUTSIDE_BANDS)


def household_root(c) -> Column:
    """Text before the first hyphen of a contract number; a missing number gives ''."""
    return F.substring_index(F.coalesce(_col(c), F.lit("")), "-", 1)


def range_label(lo, hi) -> Column:
    """Bin label ``[lo-hi)`` with two decimals, rounded half to even on the exact value."""
    return F.concat(F.lit("["), F.call_function("format_number", _col(lo), F.lit("0.00")), F.lit("-"),
                    F.call_function("format_number", _col(hi), F.lit("0.00")), F.lit(")"))


def sigmoid(c) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(c)))


def classify(p, threshold: float) -> Column:
    """1 when ``p >= threshold`` else 0 (NULL stays NULL)."""
    return (_col(p) >= F.lit(threshold)).cast("int")


_DAY_FIRST = r"^([0-9]{1,2})[./]([0-9]{1,2})[./]([0-9]{4})$"


def parse_day_first_date(c) -> Column:
    """Midnight of a ``dd.mm.yyyy`` or ``dd/mm/yyyy`` date; NULL for anything else or impossible dates."""
    c = strip_unicode(_col(c))

    def part(i: int) -> Column:
        return F.regexp_extract(c, _DAY_FIRST, i).try_cast("int")

    return F.when(c.rlike(_DAY_FIRST), F.try_make_timestamp_ntz(
        part(3), part(2), part(1), F.lit(0), F.lit(0), F.lit(0)))


def parse_timestamp(c, formats: Sequence[str]) -> Column:
    """Zone-less timestamp from text in the first of ``formats`` that parses; NULL when none does."""
    parsed = [F.try_to_timestamp(_col(c), F.lit(f)) for f in formats]
    return F.coalesce(*parsed).cast("timestamp_ntz")
