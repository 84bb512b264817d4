"""Calendar period keys for daily bars.

Grains used across the library:

* ``month``         -- ``yyyy-MM``
* ``year``          -- ``yyyy``
* ``week``          -- true ISO week, ``YYYY-Www`` with the ISO week-based year
* ``calendar_week`` -- the dashboard's candle week: the *calendar* year paired
  with the ISO week number, same layout.  2021-01-01 is ``2021-W53`` there but
  ``2020-W53`` as a true ISO week; 2024-12-30 is ``2024-W01`` there and
  ``2025-W01`` as an ISO week.

The dashboard's own "weekly" return and average tables key bars by the first
seven characters of the date, i.e. by month; :data:`PAGE_GRAIN_KEYS` maps its
grain names onto these keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("week", "month", "year")

# Dashboard grain name -> key used for its return and average tables.  Its
# "weekly" tables take the first seven characters of the date (a month).
PAGE_GRAIN_KEYS = {"weekly": "month", "monthly": "month", "yearly": "year"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_year(date: str | Column) -> Column:
    """ISO week-based year of a date."""
    return F.extract(F.lit("YEAROFWEEK"), _col(date)).cast("int")


def iso_week(date: str | Column) -> Column:
    """ISO week number (1 to 53) of a date."""
    return F.weekofyear(_col(date))


def period_key(date: str | Column, grain: str) -> Column:
    """String period key of ``date`` at ``grain`` (see the module docstring)."""
    d = _col(date)
    if grain == "month":
        return F.date_format(d, "yyyy-MM")
    if grain == "year":
        return F.date_format(d, "yyyy")
    if grain == "week":
        return F.format_string("%04d-W%02d", iso_year(d), iso_week(d))
    if grain == "calendar_week":
        return F.format_string("%04d-W%02d", F.year(d), iso_week(d))
    raise ValueError(f"unknown grain {grain!r}; expected week, month, year or calendar_week")


def page_period_key(date: str | Column, page_grain: str | Column) -> Column:
    """Period key for a dashboard grain name, which may vary per row.

    ``weekly`` and ``monthly`` give ``yyyy-MM``, ``yearly`` gives ``yyyy``;
    any other value gives null.
    """
    d = _col(date)
    if isinstance(page_grain, str) and page_grain in PAGE_GRAIN_KEYS:
        return period_key(d, PAGE_GRAIN_KEYS[page_grain])
    if isinstance(page_grain, str):
        page_grain = F.col(page_grain)
    return (
        F.when(page_grain.isin("weekly", "monthly"), F.date_format(d, "yyyy-MM"))
        .when(page_grain == "yearly", F.date_format(d, "yyyy"))
    )
