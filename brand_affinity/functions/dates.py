"""Date helpers: the filing-day window, event age and UTC days."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def window_bounds(target_date: str, days: int) -> tuple[str, str]:
    """First and last filing day (yyyyMMdd) of the window ending on target_date.

    The window holds days + 1 calendar days; days = 0 keeps the target alone.
    """
    if days < 0:
        raise ValueError("days must be >= 0")
    end = datetime.strptime(target_date, "%Y-%m-%d")
    start = end - timedelta(days=days)
    return start.strftime("%Y%m%d"), end.strftime("%Y%m%d")


def window_days(target_date: str, days: int) -> list[str]:
    """Every filing day of the window, oldest first."""
    end = datetime.strptime(target_date, "%Y-%m-%d")
    return [(end - timedelta(days=d)).strftime("%Y%m%d") for d in range(days, -1, -1)]


def age_days(dt: Column | str, target_date: str) -> Column:
    """Whole calendar days from a yyyyMMdd filing day to target_date."""
    dt = F.col(dt) if isinstance(dt, str) else dt
    return F.datediff(F.to_date(F.lit(target_date), "yyyy-MM-dd"), F.to_date(dt, "yyyyMMdd"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(ts)
    days = F.floor(micros / F.lit(float(_MICROS_PER_DAY))).cast("int")
    return F.date_from_unix_date(days)


def span_params(params, days: list[str]):
    """`params` with the shortest window that holds all of the filing days `days`."""
    first, last = (datetime.strptime(d, "%Y%m%d") for d in (min(days), max(days)))
    return params.with_(target_date=last.strftime("%Y-%m-%d"), days=(last - first).days)
