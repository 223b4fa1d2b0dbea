"""Date and time expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text timestamps in incident exports: month/day/year, 12-hour clock, AM/PM.
US_12H_FORMAT = "MM/dd/yyyy hh:mm:ss a"

# Police watches by hour of day, as (first hour, last hour, label); a range
# whose first hour is above its last wraps past midnight.
POLICE_WATCHES: Sequence[tuple[int, int, str]] = (
    (5, 11, "First"),
    (12, 12, "First->Second"),
    (13, 19, "Second"),
    (20, 20, "Second->Third"),
    (21, 3, "Third"),
    (4, 4, "Third->First"),
)


def parse_local_timestamp(text: Column, fmt: str = US_12H_FORMAT) -> Column:
    """Parse local-time text with a fixed pattern into ``timestamp_ntz``."""
    return F.to_timestamp_ntz(text, F.lit(fmt))


def hour_label(hour: Column, ranges: Sequence[tuple[int, int, str]] = POLICE_WATCHES,
               default: str | None = "Unknown") -> Column:
    """Label an hour by the first range containing it; ranges may wrap midnight."""
    expr = None
    for lo, hi, label in ranges:
        cond = hour.between(lo, hi) if lo <= hi else (hour >= lo) | (hour <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def week_of_month(d: Column, iso_cycle: bool = False) -> Column:
    """Week of month 1-5: ``(day - 1) div 7 + 1``, or ``(ISO week - 1) mod 5 + 1``."""
    if iso_cycle:
        return (F.pmod(F.weekofyear(d) - 1, F.lit(5)) + 1).cast("int")
    return (F.floor((F.dayofmonth(d) - 1) / 7) + 1).cast("int")


def month_start(d: Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.make_date(F.year(d), F.month(d), F.lit(1))


def days_since(ts: Column, anchor: str) -> Column:
    """Signed fractional days from ``anchor`` (``'YYYY-MM-DD hh:mm:ss'``) to ``ts``."""
    micros = F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.lit(anchor)), ts)
    return micros.cast("double") / F.lit(86_400_000_000.0)
