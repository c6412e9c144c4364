"""Order-date text and calendar keys.

Upstream systems send dates as US text such as ``1/6/2015 20:04``: month and
day with or without a leading zero, a four-digit year, an hour from 0 to 23
and a two-digit minute. Anything else (ISO text, ``n/a``, impossible days
such as 2/30) reads as NULL rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_DATETIME_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}\z"


def parse_us_datetime(text: Column | str) -> Column:
    """Wall-clock timestamp (without time zone) of US date-time text, or NULL.

    The pattern check rejects other shapes (ISO text, padding blanks, short
    minutes). What passes is put in ISO order and cast, which costs far less
    than parsing by a format and turns impossible days and times into NULL.
    """
    text = F.col(text) if isinstance(text, str) else text
    day, clock = F.substring_index(text, " ", 1), F.substring_index(text, " ", -1)
    month, month_day, year = F.substring_index(day, "/", 1), F.substring_index(F.substring_index(day, "/", 2), "/", -1), F.substring_index(day, "/", -1)
    iso = F.concat(year, F.lit("-"), month, F.lit("-"), month_day, F.lit(" "), clock)
    return F.when(text.rlike(US_DATETIME_PATTERN), iso.try_cast("timestamp_ntz"))


def date_key(day: Column | str) -> Column:
    """The yyyymmdd integer key of a date or timestamp."""
    day = F.col(day) if isinstance(day, str) else day
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def key_to_date(key: Column | str) -> Column:
    """The calendar date of a yyyymmdd key."""
    key = F.col(key) if isinstance(key, str) else key
    return F.make_date(F.floor(key / 10000).cast("int"),
                       (F.floor(key / 100) % 100).cast("int"),
                       (key % 100).cast("int"))


def key_year_month(key: Column | str) -> Column:
    """The ``yyyy-MM`` label of a yyyymmdd key, without a calendar join."""
    key = F.col(key) if isinstance(key, str) else key
    return F.format_string("%04d-%02d", F.floor(key / 10000).cast("int"),
                           (F.floor(key / 100) % 100).cast("int"))


def key_month(key: Column | str) -> Column:
    """The yyyymm integer of a yyyymmdd key (cheap to group on)."""
    key = F.col(key) if isinstance(key, str) else key
    return F.floor(key / 100).cast("int")


def month_label(yyyymm: Column | str) -> Column:
    """The ``yyyy-MM`` label of a yyyymm integer."""
    m = F.col(yyyymm) if isinstance(yyyymm, str) else yyyymm
    return F.format_string("%04d-%02d", F.floor(m / 100).cast("int"), (m % 100).cast("int"))


def key_year(key: Column | str) -> Column:
    key = F.col(key) if isinstance(key, str) else key
    return F.floor(key / 10000).cast("int")


def month_index(year_month: Column | str) -> Column:
    """Months since year 0 of a ``yyyy-MM`` label, for calendar arithmetic."""
    ym = F.col(year_month) if isinstance(year_month, str) else year_month
    return F.substring(ym, 1, 4).cast("int") * 12 + F.substring(ym, 6, 2).cast("int") - 1
