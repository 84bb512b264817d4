"""Null-safe statistical aggregate expressions and report labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cadence bands on the mean calendar gap between bars, bounds inclusive.
PERIODICITY_BANDS = (("daily", 0.9, 1.1), ("weekly", 6.0, 8.0), ("monthly", 28.0, 31.0))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation over rows where both values are non-null.

    Null when fewer than two such rows exist or either side is constant on
    them.  ``corr`` itself raises on a constant series under ANSI mode, so the
    co-moments are combined with ``try_divide`` instead.
    """
    x, y = _col(x), _col(y)
    return F.try_divide(
        F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    )


def pair_count(x: str | Column, y: str | Column) -> Column:
    """Number of rows where both values are non-null (0 when there are none)."""
    return F.coalesce(F.regr_count(_col(y), _col(x)), F.lit(0)).cast("bigint")


def periodicity_label(avg_gap_days: str | Column) -> Column:
    """Cadence label for a mean day gap.

    ``N/A`` for null, ``daily`` / ``weekly`` / ``monthly`` inside their bands,
    otherwise the gap rounded half up to one decimal, as ``1.4 days (non standard)``.
    """
    g = _col(avg_gap_days)
    label = F.when(g.isNull(), F.lit("N/A"))
    for name, lo, hi in PERIODICITY_BANDS:
        label = label.when(g.between(lo, hi), F.lit(name))
    return label.otherwise(
        F.concat(F.format_string("%.1f", F.round(g, 1)), F.lit(" days (non standard)"))
    )


def percent_label(value: str | Column) -> Column:
    """``12.34%`` for a value, null for null."""
    v = _col(value)
    return F.when(v.isNotNull(), F.format_string("%.2f%%", v))


def safe_pct_change(new: str | Column, base: str | Column) -> Column:
    """``(new - base) / base * 100``, null when either is null or ``base`` is 0."""
    n, b = _col(new), _col(base)
    return F.try_divide(n - b, b) * F.lit(100.0)
