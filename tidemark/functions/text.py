"""Parsing and formatting of the text fields found in the raw files.

All parsers are strict and total: text that does not have the expected shape
gives NULL instead of raising, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.codes import encode

# English month abbreviations in calendar order, as written in message times.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# English weekday abbreviations, as written in message times.
WEEKDAY_ABBREVIATIONS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]

# Pattern of a message time stamp, e.g. 'Mon Jan 01 00:00:07.070000 2024'.
MESSAGE_TIME_FORMAT = "EEE MMM dd HH:mm:ss.SSSSSS yyyy"

# Pattern of a per-minute archive label, e.g. '01_01_2024_00_07'.
MINUTE_LABEL_FORMAT = "dd_MM_yyyy_HH_mm"

_MESSAGE_TIME_RE = (
    r"^(" + "|".join(WEEKDAY_ABBREVIATIONS) + r") (" + "|".join(MONTH_ABBREVIATIONS) + r") "
    r"([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}\.[0-9]{6}) ([0-9]{4})\z"
)
_TWEET_TIME_RE = (
    r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ([A-Z][a-z]{2}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) "
    r"([+-][0-9]{2})([0-5][0-9]) ([0-9]{4})$"
)

_TARGETING_AGE_RE = r"^Age ([0-9]+)-([0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_missing(c: Column | str) -> Column:
    """True for NULL or the empty string."""
    col = _col(c)
    return col.isNull() | (col == F.lit(""))


def parse_rating(c: Column | str) -> Column:
    """Integer part of a rating such as '4', ' 4' or '4.0'; NULL for other text."""
    s = strip_space(c)
    whole = F.regexp_extract(s, r"^([+-]?[0-9]+)", 1)
    ok = s.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$")
    return F.when(ok, whole.try_cast("int"))


def parse_iso_date(c: Column | str) -> Column:
    """A real calendar date written yyyy-MM-dd (after trimming), else NULL."""
    s = strip_space(c)
    return F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))


def parse_message_time(c: Column | str) -> Column:
    """Read 'EEE MMM dd HH:mm:ss.SSSSSS yyyy' as a TIMESTAMP_NTZ, to the microsecond.

    The weekday must be an English abbreviation but is not checked against the
    date. The result does not depend on the session time zone. Text of another
    shape, or an impossible date or time, gives NULL.
    """
    s = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(s, _MESSAGE_TIME_RE, i)

    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), part(2)).cast("int")
    seconds = part(6).try_cast("decimal(8,6)")
    stamp = F.try_make_timestamp_ntz(
        part(7).cast("int"),
        month_no,
        part(3).cast("int"),
        part(4).cast("int"),
        part(5).cast("int"),
        seconds,
    )
    return F.when(s.rlike(_MESSAGE_TIME_RE) & (seconds < 60), stamp)


def parse_tweet_time(c: Column | str) -> Column:
    """Read 'EEE MMM dd HH:mm:ss Z yyyy' as a TIMESTAMP_NTZ in UTC; NULL for anything else.

    The zone is an offset such as +0000. The weekday must be an English
    abbreviation but is not checked against the date.
    """
    s = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(s, _TWEET_TIME_RE, i).try_cast("int")

    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.regexp_extract(s, _TWEET_TIME_RE, 2))
    local = F.try_make_timestamp_ntz(
        part(9), month_no.cast("int"), part(3), part(4), part(5), part(6).cast("decimal(8,6)")
    )
    # The sign stands with the hours, which may be -00.
    west = F.regexp_extract(s, _TWEET_TIME_RE, 7).startswith("-")
    minutes = F.abs(part(7)) * 60 + part(8)
    utc = F.timestamp_add("MINUTE", F.when(west, minutes).otherwise(-minutes), local)
    return F.when(s.rlike(_TWEET_TIME_RE) & (part(6) < 60), utc)


def format_message_time(c: Column | str) -> Column:
    """Write a timestamp as 'EEE MMM dd HH:mm:ss.SSSSSS yyyy' in English."""
    return F.date_format(_col(c), MESSAGE_TIME_FORMAT)


def minute_label(c: Column | str) -> Column:
    """The 'dd_MM_yyyy_HH_mm' label of the minute holding a timestamp."""
    return F.date_format(_col(c), MINUTE_LABEL_FORMAT)


def format_seconds(c: Column | str) -> Column:
    """A timestamp as 'yyyy-MM-dd HH:mm:ss' text."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")


def parse_targeting(c: Column | str) -> dict[str, Column]:
    """Split 'Age <min>-<max>, <interest>, <location>' into coded parts.

    Returns the columns ``valid``, ``min_age``, ``max_age``, ``interest_id``
    and ``location_id``. The text must split on commas into exactly three
    parts; after trimming, the first must read 'Age <digits>-<digits>' (any
    width). Interest and location names are coded exactly; an unknown name
    gives a NULL code but the line stays valid.
    """
    parts = F.split(_col(c), ",", -1)
    first = F.trim(F.get(parts, 0))
    valid = _col(c).isNotNull() & (F.size(parts) == 3) & F.coalesce(first.rlike(_TARGETING_AGE_RE), F.lit(False))
    return {
        "valid": valid,
        "min_age": F.regexp_extract(first, _TARGETING_AGE_RE, 1).try_cast("int"),
        "max_age": F.regexp_extract(first, _TARGETING_AGE_RE, 2).try_cast("int"),
        "interest_id": encode("interest", F.trim(F.get(parts, 1))),
        "location_id": encode("location", F.trim(F.get(parts, 2))),
    }
