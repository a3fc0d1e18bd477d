"""Calendar rules that assign a timestamp or a day to a bar.

Bars close at a cut-off time of day.  A print at or before the cut-off
belongs to that day's bar; a later print belongs to the next bar.  The shift
below moves the cut-off to midnight so that ``to_date`` does the rounding:
adding (24h - cut-off - 1 microsecond) maps ``D cut-off`` to ``D`` and
``D cut-off + 1us`` to ``D + 1``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cutoff_shift(cutoff: str) -> Column:
    hours, minutes = (int(part) for part in cutoff.split(":"))
    micros = (24 * 3600 - hours * 3600 - minutes * 60) * 1_000_000 - 1
    seconds, micro = divmod(micros, 1_000_000)
    h, rem = divmod(seconds, 3600)
    m, s = divmod(rem, 60)
    return F.expr(f"INTERVAL '0 {h:02d}:{m:02d}:{s:02d}.{micro:06d}' DAY TO SECOND")


def session_day(ts: Column, cutoff: str = "15:30") -> Column:
    """The calendar day whose cut-off is the first at or after ``ts``."""
    return F.to_date(ts + _cutoff_shift(cutoff))


def on_or_after_weekday(day: Column, weekday: str) -> Column:
    """The first given weekday (``"FRI"``) on or after ``day``."""
    return F.next_day(F.date_sub(day, 1), weekday)


def weekly_bar_date(ts: Column, weekday: str = "FRI", cutoff: str = "15:30") -> Column:
    """Bar of the earliest ``weekday`` D with ``ts <= D cutoff``."""
    return on_or_after_weekday(session_day(ts, cutoff), weekday)


def daily_bar_date(ts: Column, cutoff: str = "15:30") -> Column:
    """Bar of the earliest Monday-to-Friday D with ``ts <= D cutoff``."""
    day = session_day(ts, cutoff)
    dow = F.dayofweek(day)  # 1 = Sunday, 7 = Saturday
    return F.when(dow == 7, F.date_add(day, 2)).when(dow == 1, F.date_add(day, 1)).otherwise(day)


def week_ending(day: Column, weekday: str = "FRI") -> Column:
    """Week of the earliest ``weekday`` on or after a bar date."""
    return on_or_after_weekday(day, weekday)


def month_ending(day: Column) -> Column:
    """Last calendar day of the month."""
    return F.last_day(day)
