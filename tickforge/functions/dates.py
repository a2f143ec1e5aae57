"""Date text parsing and calendar column helpers, all built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A vendor bar date: four-digit year, one- or two-digit month and day, then
# optionally a space or 'T' and hh:mm:ss. Group 1 is the date part.
BAR_DATETIME_PATTERN = r"\A(\d{4}-\d{1,2}-\d{1,2})([ T]\d{2}:\d{2}:\d{2})?\z"

# A plain year-month-day text with nothing else around it.
PLAIN_DATE_PATTERN = r"\A\d{4}-\d{1,2}-\d{1,2}\z"


def bar_date_from_text(text: Column) -> Column:
    """Calendar date of a vendor datetime text, or NULL if it is not one.

    White space around the text is ignored; the time of day is dropped; an
    impossible date such as the 31st of a 30-day month gives NULL.
    """
    trimmed = F.regexp_replace(text, r"\A\s+|\s+\z", "")
    date_part = F.regexp_extract(trimmed, BAR_DATETIME_PATTERN, 1)
    return F.when(trimmed.rlike(BAR_DATETIME_PATTERN), F.try_to_date(date_part, "yyyy-M-d"))


def reformat_date_text(text: Column) -> Column:
    """``2024-1-5`` becomes ``2024-01-05 00:00:00``; any other form becomes NULL."""
    parsed = F.try_to_date(text, "yyyy-M-d")
    return F.when(text.rlike(PLAIN_DATE_PATTERN), F.date_format(parsed, "yyyy-MM-dd 00:00:00"))


def is_weekday(day: Column) -> Column:
    """True for Monday to Friday (``weekday`` counts Monday as 0)."""
    return F.weekday(day) < 5
