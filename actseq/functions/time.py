"""Day and time parsing.

All times are local wall-clock times (``timestamp_ntz``), so midnight of a day
never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date-time text: YYYY-MM-DD HH:MM:SS, a T allowed for the space, and an
# optional fraction of one to six digits.
DATETIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
# Accepted day text: YYYY-MM-DD.
DAY_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_datetime_text(c: Column | str) -> Column:
    """Strictly parse date-time text to ``timestamp_ntz``; anything else is null.

    The shape is checked by pattern first, so lenient cast forms (a bare date,
    one-digit months) are rejected; the cast then rejects impossible values
    such as February 30 or hour 25.
    """
    text = _col(c).cast("string")
    parsed = F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz")
    return F.when(text.rlike(DATETIME_TEXT_PATTERN), parsed)


def parse_day(c: Column | str) -> Column:
    """Parse ``YYYY-MM-DD`` text and print it back; null when it is not a date."""
    text = _col(c).cast("string")
    day = F.when(text.rlike(DAY_TEXT_PATTERN), text.try_cast("date"))
    return F.date_format(day, "yyyy-MM-dd")


def strict_date(c: Column | str) -> Column:
    """The date of ``YYYY-MM-DD`` text; null for any other text."""
    text = _col(c).cast("string")
    return F.when(text.rlike(DAY_TEXT_PATTERN), text.try_cast("date"))


def day_start(day: Column | str, minus_days: int | Column = 0) -> Column:
    """Midnight (``timestamp_ntz``) of ``day`` minus ``minus_days`` days.

    ``day`` is a ``YYYY-MM-DD`` string column, or a Python string literal when
    given as ``F.lit``.
    """
    d = _col(day).cast("date")
    if not (isinstance(minus_days, int) and minus_days == 0):
        d = F.date_sub(d, minus_days)
    return d.cast("timestamp_ntz")


def literal_day_start(day: str, minus_days: int = 0) -> Column:
    """Midnight of a literal ``YYYY-MM-DD`` day minus some days, folded to a constant."""
    return day_start(F.lit(day), minus_days)
