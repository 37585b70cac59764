"""Parsing of the feeds' wall-clock date and time strings, and hourly slots.

Times carry no zone, so nothing here goes through a zoned TIMESTAMP: dates are built from
their integer parts and slots from integer minutes of the day.

The expressions are kept cheap on purpose: parts are cut with ``substring_index`` (no
arrays), calendar validity is integer arithmetic, and shapes are checked by one regular
expression per field. The optimizer copies these expressions into every filter pushed
below them (validity, year range, join keys), so their cost is paid several times a row.
"""

from pyspark.sql import Column, functions as F

# yyyy-MM-ddTHH:mm:ss, the reading time of the weather feed.
READING_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# MM/dd/yyyy: exactly three integer parts.
COMPLAINT_DATE = r"^[0-9]+/[0-9]+/[0-9]+\z"
# HH:mm:ss: exactly three parts, the first two integers; the third is not checked.
COMPLAINT_TIME = r"^[0-9]+:[0-9]+:[^:]*\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def matches(col, pattern: str) -> Column:
    """True when the whole string matches; false for null."""
    return F.coalesce(F.regexp_like(_c(col), F.lit(pattern)), F.lit(False))


def _nth(col, sep: str, i: int) -> Column:
    """Field ``i`` (0-based) of a string known to hold at least i+1 fields."""
    head = F.substring_index(_c(col), sep, i + 1)
    return head if i == 0 else F.substring_index(head, sep, -1)


def is_calendar_date(y, m, d) -> Column:
    """Year 0-9999, month 1-12 and a day that exists in that month (Gregorian leap years)."""
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    days = (F.when(m == 2, F.when(leap, 29).otherwise(28))
            .when(m.isin(4, 6, 9, 11), 30).otherwise(31))
    return F.coalesce(y.between(0, 9999) & m.between(1, 12) & d.between(1, days), F.lit(False))


def calendar_date(y, m, d) -> Column:
    """A DATE, or null for an impossible calendar day (Feb 30, month 13, ...)."""
    return F.when(is_calendar_date(y, m, d), F.make_date(y, m, d))


def slot_minute(hour, minute, width=60) -> Column:
    """Minute of day rounded to the nearest multiple of ``width``, halves up.

    23:30-23:59 gives 1440 of the same day; see ``roll_over_midnight``.
    """
    half = width // 2
    return (F.floor((_c(hour) * 60 + _c(minute) + half) / width) * width).cast("int")


def roll_over_midnight(date, minute) -> tuple:
    """Move slot minute 1440 to minute 0 of the next day. Returns (date, minute)."""
    late = _c(minute) >= 1440
    return (F.when(late, F.date_add(_c(date), 1)).otherwise(_c(date)),
            F.when(late, _c(minute) - 1440).otherwise(_c(minute)).cast("int"))


def reading_time(col="obs_time", checked=False) -> dict:
    """Parts of a 'yyyy-MM-ddTHH:mm:ss' string: date, hour, minute and an orderable
    timestamp; all null when the date or the time is impossible. ``checked`` says the
    shape was already verified by a filter."""
    c = _c(col)
    y, mo, d, h, mi, s = (F.substring(c, pos, n).try_cast("int")
                          for pos, n in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)))
    ok = is_calendar_date(y, mo, d) & h.between(0, 23) & mi.between(0, 59) & s.between(0, 59)
    if not checked:
        ok = matches(c, READING_TIME) & ok
    return {"ok": ok, "date": F.when(ok, F.make_date(y, mo, d)), "hour": F.when(ok, h),
            "minute": F.when(ok, mi), "ts": F.when(ok, F.make_timestamp_ntz(y, mo, d, h, mi, s))}


def complaint_date(col="cmplnt_fr_dt", checked=False) -> Column:
    """'MM/dd/yyyy' as a DATE; null unless three integer parts form a real calendar date.
    ``checked`` says the shape (three digit groups) was already verified by a filter."""
    c = _c(col)
    m, d, y = (_nth(c, "/", i).try_cast("int") for i in range(3))
    ok = is_calendar_date(y, m, d)
    if not checked:
        ok = matches(c, COMPLAINT_DATE) & ok
    return F.when(ok, F.make_date(y, m, d))


def complaint_time(col="cmplnt_fr_tm", checked=False) -> dict:
    """'HH:mm:ss' as hour and minute, valid when hour is 0-23 and minute 0-59."""
    c = _c(col)
    h, m = _nth(c, ":", 0).try_cast("int"), _nth(c, ":", 1).try_cast("int")
    ok = F.coalesce(h.between(0, 23) & m.between(0, 59), F.lit(False))
    if not checked:
        ok = matches(c, COMPLAINT_TIME) & ok
    return {"ok": ok, "hour": F.when(ok, h), "minute": F.when(ok, m)}


def well_formed_complaint_time(date_col="cmplnt_fr_dt", time_col="cmplnt_fr_tm") -> Column:
    """Both strings have the shape of a complaint date and time: a cheap filter on the raw
    columns that runs before any value is parsed."""
    return matches(date_col, COMPLAINT_DATE) & matches(time_col, COMPLAINT_TIME)
