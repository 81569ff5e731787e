"""Date and time parsing for the dirty text dates of the exports and messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_ISO_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TWEET_TIME = r"^[A-Za-z]{3} [A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}$"


def day_first_date(text: Column) -> Column:
    """``d/M/yyyy`` text (one or two digit day and month) to DATE; anything else NULL.

    Month-first values that do not form a real day-first date, impossible dates,
    ISO text and blanks all give NULL.
    """
    return F.when(text.rlike(_DAY_FIRST), F.try_to_date(text, "d/M/yyyy"))


def iso_midnight_text(day: Column) -> Column:
    """A DATE as the message form ``yyyy-MM-ddT00:00:00``."""
    return F.date_format(day, "yyyy-MM-dd'T'00:00:00")


def iso_date_prefix(text: Column) -> Column:
    """DATE from text that starts with a valid ``yyyy-MM-dd`` followed by nothing, T or a space."""
    tail = F.substring(text, 11, 1)
    shaped = text.rlike(_ISO_PREFIX) & ((F.length(text) == 10) | tail.isin("T", " "))
    return F.when(shaped, F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def tweet_time(text: Column) -> Column:
    """``EEE MMM dd HH:mm:ss +0000 yyyy`` text to a UTC timestamp; other forms NULL.

    The weekday is not checked: Spark refuses ``EEE`` when parsing, and the export's
    weekday carries no information beyond the date.
    """
    return F.when(
        text.rlike(_TWEET_TIME),
        F.try_to_timestamp(F.substring(text, 5, 100), F.lit("MMM dd HH:mm:ss Z yyyy")),
    )


def utc_date(time: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def monday_of(day: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", day).cast("date")
