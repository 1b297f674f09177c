"""Date and time expressions for deadlines and departures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetplan.config import DEPARTURE_HOUR


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def departure_start(departure: Column | str, hour: int = DEPARTURE_HOUR) -> Column:
    """The calendar day of ``departure`` at ``hour``:00, as a naive timestamp."""
    day = F.to_date(_c(departure))
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), F.lit(hour), F.lit(0), F.lit(0)
    )


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Signed minutes from ``start`` to ``end`` as a double; null if either is null."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)) / F.lit(60_000_000.0)


def add_days(ts: Column | str, days: Column) -> Column:
    """``ts`` plus a whole number of days, keeping the timestamp naive."""
    return _c(ts) + F.make_dt_interval(days.cast("int"))
