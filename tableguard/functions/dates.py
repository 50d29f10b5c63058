"""Date expressions for Sunday-based weeks, duration caps and date order checks."""

from typing import Literal

CapMode = Literal["week_number", "elapsed"]
OrderMode = Literal["calendar", "day_year"]


def sunday_week(date: str) -> str:
    """Return the week of the year, 0 to 53. Week 1 starts on the first Sunday, unlike ISO ``weekofyear``."""
    return f"CAST((dayofyear({date}) + 7 - dayofweek({date})) DIV 7 AS INT)"


def add_weeks(date: str, weeks: int | str) -> str:
    """Add an integer number of weeks to a date."""
    return f"date_add({date}, 7 * ({weeks}))"


def exceeds_weeks(start: str, end: str, weeks: int, mode: CapMode) -> str:
    """True if the date range is longer than ``weeks``.

    ``elapsed`` counts days. ``week_number`` subtracts the two week numbers and ignores the years,
    so it allows up to six extra days and misses most ranges that cross a year boundary.
    """
    if mode == "week_number":
        return f"({sunday_week(end)} - {sunday_week(start)} > {weeks})"
    if mode == "elapsed":
        return f"(datediff({end}, {start}) > {7 * weeks})"
    raise ValueError(f"unknown cap mode {mode!r}")


def capped_end(start: str, end: str, weeks: int, mode: CapMode = "week_number") -> str:
    """Return ``start`` plus ``weeks`` if the range exceeds the cap; otherwise, or if a date is null, ``end``."""
    return f"IF({exceeds_weeks(start, end, weeks, mode)}, {add_weeks(start, weeks)}, {end})"


def ends_after(start: str, end: str, mode: OrderMode = "calendar") -> str:
    """True if ``end`` is after ``start``. ``day_year`` compares only year and day, ignoring the month."""
    if mode == "calendar":
        return f"({end} > {start})"
    if mode == "day_year":
        return f"(year({end}) > year({start}) OR (year({end}) = year({start}) AND day({end}) > day({start})))"
    raise ValueError(f"unknown date order mode {mode!r}")


def truncate_to_seconds(timestamp: str) -> str:
    """Drop the fractional seconds from a ``TIMESTAMP_NTZ`` value.

    ``date_trunc`` would convert through the session time zone and shift timestamps that fall in a
    daylight-saving gap.
    """
    return f"({timestamp} - make_dt_interval(0, 0, 0, extract(SECOND FROM {timestamp}) % 1))"
