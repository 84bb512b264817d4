"""Column expressions that turn downloaded text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never fail on a bad value: anything unreadable becomes
null instead of raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A usable bar date: ten characters of yyyy-MM-dd, then nothing, or a space
# or 'T' followed by any time / offset text.  (?s) lets '.' cross newlines,
# which error pages contain.
USABLE_DATE_PATTERN = r"(?s)^\d{4}-\d{2}-\d{2}([ T].*)?$"

# A decimal number as the downloader writes it: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.  Anything else,
# including 'NaN', 'n/a' and Java-only forms such as '1.5d', is unreadable.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable_date(text: str | Column) -> Column:
    """Date of a downloaded ``bar_date`` text, or null when it is not usable.

    The text is trimmed; its first ten characters must be a real calendar day
    in ``yyyy-MM-dd`` layout, followed by nothing, a space or ``T``.  Any
    time of day or UTC offset after that is ignored, so
    ``2021-03-04T00:00:00-05:00`` is 2021-03-04.
    """
    t = F.trim(_col(text))
    return F.when(
        F.regexp_like(t, F.lit(USABLE_DATE_PATTERN)),
        F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"),
    )


def date_problem(text: str | Column) -> Column:
    """Why a ``bar_date`` text is unusable: ``missing_date``, ``invalid_date`` or null."""
    t = F.trim(_col(text))
    return (
        F.when(t.isNull() | (t == ""), F.lit("missing_date"))
        .when(usable_date(text).isNull(), F.lit("invalid_date"))
    )


def parse_decimal(text: str | Column) -> Column:
    """Double read from trimmed decimal text; null for null, empty or unreadable text."""
    t = F.trim(_col(text))
    return F.when(
        F.regexp_like(t, F.lit(DECIMAL_PATTERN)), t.try_cast("double")
    )


def nan_to_null(c: str | Column) -> Column:
    """The value with NaN replaced by null, so null tests and aggregates see it as missing."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))
