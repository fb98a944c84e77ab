"""Interval text in the export format, written and parsed with column
expressions.

The export writes a day-time interval as ``N days HH:MM:SS`` with up to six
fractional digits: ``1 day`` is singular, a zero days part is left out, a zero
time part is left out when there are days, and zero reads ``00:00:00``.
Spark's own interval text (``INTERVAL '...' DAY TO SECOND``) is a different
format, so neither a cast nor the CSV writer can do this.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martlet.functions.columns import ColumnOrName, _col, interval_from_micros, interval_micros

_DAY = 86_400_000_000
_HOUR = 3_600_000_000
_MINUTE = 60_000_000
_SECOND = 1_000_000

# Optional signed days part, then an optional signed H:MM:SS[.ffffff] part.
_INTERVAL_TEXT = r"^\s*(?:(-?\d+)\s+days?)?\s*(?:(-?)(\d+):(\d{1,2}):(\d{1,2})(?:\.(\d{1,6}))?)?\s*$"


def _two(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def format_interval(interval: ColumnOrName) -> Column:
    """Render a day-time interval as export text; null stays null."""
    micros = interval_micros(interval)
    sign = F.when(micros < 0, F.lit("-")).otherwise(F.lit(""))
    magnitude = F.abs(micros)
    days = (magnitude - magnitude % F.lit(_DAY)) / F.lit(_DAY)
    days = days.cast("long")
    rest = magnitude % F.lit(_DAY)
    hours = ((rest - rest % F.lit(_HOUR)) / F.lit(_HOUR)).cast("long")
    minutes = (((rest % F.lit(_HOUR)) - rest % F.lit(_MINUTE)) / F.lit(_MINUTE)).cast("long")
    seconds = (((rest % F.lit(_MINUTE)) - rest % F.lit(_SECOND)) / F.lit(_SECOND)).cast("long")
    fraction = rest % F.lit(_SECOND)
    fraction_text = F.when(
        fraction > 0,
        F.concat(F.lit("."), F.regexp_replace(F.lpad(fraction.cast("string"), 6, "0"), "0+$", "")),
    ).otherwise(F.lit(""))
    days_text = F.when(days == 0, F.lit(None).cast("string")).otherwise(
        F.concat(sign, days.cast("string"), F.when(days == 1, F.lit(" day")).otherwise(F.lit(" days")))
    )
    time_text = F.when((rest == 0) & (days != 0), F.lit(None).cast("string")).otherwise(
        F.concat(sign, _two(hours), F.lit(":"), _two(minutes), F.lit(":"), _two(seconds), fraction_text)
    )
    return F.when(micros.isNotNull(), F.concat_ws(" ", days_text, time_text))


def parse_interval(text: ColumnOrName) -> Column:
    """Parse export interval text back to a day-to-second interval.

    Accepts ``245 days 21:12:34``, ``1 day 00:00:01.5``, ``3 days`` and
    ``07:53:03``. Empty or null text gives null; text that does not match
    gives null as well.
    """
    t = _col(text)

    def group(i: int) -> Column:
        return F.regexp_extract(t, _INTERVAL_TEXT, i)

    matches = t.rlike(_INTERVAL_TEXT) & (F.trim(t) != F.lit(""))
    days = F.when(group(1) != "", group(1).cast("long")).otherwise(F.lit(0))
    time_sign = F.when(group(2) == "-", F.lit(-1)).otherwise(F.lit(1))
    hours = F.when(group(3) != "", group(3).cast("long")).otherwise(F.lit(0))
    minutes = F.when(group(4) != "", group(4).cast("long")).otherwise(F.lit(0))
    seconds = F.when(group(5) != "", group(5).cast("long")).otherwise(F.lit(0))
    fraction = F.when(group(6) != "", F.rpad(group(6), 6, "0").cast("long")).otherwise(F.lit(0))
    time_micros = hours * _HOUR + minutes * _MINUTE + seconds * _SECOND + fraction
    micros = days * F.lit(_DAY) + time_sign * time_micros
    return F.when(matches, interval_from_micros(micros))
