"""Date and time expressions that are independent of the session time zone.

Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trends assume 365-day years, so Dec 31 of a leap year maps to the same value as the next Jan 1.
DAYS_PER_YEAR = 365

# Date formats for snapshot file names and market request forms.
FILE_NAME_FORMAT = "'ADP_'yyyy-MM-dd'.csv'"
FORM_DATE_FORMAT = "MM/dd/yyyy"

# Aligned blocks of days (dyadic intervals) use binary heap indexing: block b has children 2b and
# 2b + 1. This is the ID of the leaf block for 1970-01-01.
_EPOCH_BLOCK = 3 << 31
_BLOCK_LEVELS = "sequence(0, 32)"


def decimal_year(date: str) -> Column:
    """Return the calendar year plus day-of-year / 365, used as the time axis for trends."""
    return F.expr(f"year({date}) + dayofyear({date}) / {DAYS_PER_YEAR}")


def trend_day(date: str) -> Column:
    """Return ``decimal_year`` times 365 as an integer, so that sums are exact."""
    return F.expr(f"year({date}) * {DAYS_PER_YEAR} + dayofyear({date})")


def utc_date(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))")


def utc_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the UTC hour and return it as epoch seconds."""
    return F.expr(f"floor(unix_seconds({timestamp}) / 3600) * 3600")


def date_spine(start: str, end: str) -> Column:
    """Generate one row per date in ``[start, end)``. An empty range produces no rows."""
    return F.expr(
        f"explode(CASE WHEN {start} < {end} THEN sequence({start}, date_sub({end}, 1)) END)"
    )


def enclosing_blocks(date: str) -> Column:
    """Return the IDs of the aligned blocks (1, 2, 4, ... days) that contain a date."""
    return F.expr(
        f"transform({_BLOCK_LEVELS}, level -> shiftright({_day_block_sql(date)}, level))"
    )


def covering_blocks(first_date: str, last_date: str) -> Column:
    """Decompose an inclusive date range into a minimal set of aligned block IDs.

    Selects blocks that lie fully within the range but whose parents do not, giving at most two per
    level. A reversed range returns an empty array.
    """
    low = f"(shiftright({_day_block_sql(first_date)} - 1, level) + 1)"
    high = f"shiftright({_day_block_sql(last_date)} + 1, level)"
    edge_blocks = (
        f"array(if({low} % 2 = 1, {low}, NULL), if({high} % 2 = 1, {high} - 1, NULL))"
    )
    by_level = f"transform({_BLOCK_LEVELS}, level -> if({low} < {high}, {edge_blocks}, array()))"
    return F.expr(f"array_compact(flatten({by_level}))")


def snapshot_file_name(date: str) -> Column:
    """Return the snapshot file name for a date."""
    return F.date_format(F.expr(date), FILE_NAME_FORMAT)


def form_date(date: str) -> Column:
    """Format a date for a market's request form."""
    return F.date_format(F.expr(date), FORM_DATE_FORMAT)


def _day_block_sql(date: str) -> str:
    return f"({_EPOCH_BLOCK}L + unix_date({date}))"
