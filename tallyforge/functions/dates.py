"""Strict parsing of dates and timezone-naive timestamps.

A regex validates the format of the full string, and the conversion rejects invalid calendar values.
Timestamps have no time zone, so the session time zone and daylight saving do not affect them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat_ws,
    date_part,
    lit,
    make_dt_interval,
    minute,
    regexp_replace,
    rint,
    substring,
    try_to_date,
    when,
)

_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_24H_PATTERN = r"\d{1,2}:\d{2}(?::\d{2})?"
_TIME_12H_PATTERN = r"(?:0?[1-9]|1[0-2]):\d{2}:\d{2} [AaPp][Mm]"

DAY_FIRST_DATE_PATTERN = rf"\A\d{{2}}-\d{{2}}-{_YEAR_PATTERN}\z"
DAY_FIRST_TIMESTAMP_PATTERN = rf"\A\d{{1,2}}[/-]\d{{1,2}}[/-]{_YEAR_PATTERN} (?:{_TIME_24H_PATTERN}|{_TIME_12H_PATTERN})\z"
ISO_TIMESTAMP_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\d \d\d:\d\d:\d\d\z"
MONTH_YEAR_PATTERN = r"(?i)\A(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-\d\d\z"


def parse_day_first_date(text: Column) -> Column:
    """Parse a date in dd-MM-yyyy format."""
    day = substring(text, 1, 2)
    month = substring(text, 4, 2)
    year = substring(text, 7, 4)
    return when(
        text.rlike(DAY_FIRST_DATE_PATTERN),
        concat_ws("-", year, month, day).try_cast("date"),
    )


def parse_day_first_time(text: Column) -> Column:
    """Parse a timestamp such as '5/9/2016 7:04', '05-09-2016 19:04:31' or '5/9/2016 7:04:31 PM'."""
    year_first = regexp_replace(text, r"\A(\d+).(\d+).(\d+) ([\d:]+).*", "$3-$2-$1 $4")
    am_pm_offset = text.rlike(r"[Pp]").cast("int") - text.like("% 12:% %").cast("int")
    timestamp = year_first.try_cast("timestamp_ntz") + make_dt_interval(
        hours=am_pm_offset * 12
    )
    return when(text.rlike(DAY_FIRST_TIMESTAMP_PATTERN), timestamp)


def parse_iso_time(text: Column) -> Column:
    """Parse a timestamp in yyyy-MM-dd HH:mm:ss format."""
    return when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_month_year(text: Column) -> Column:
    """Parse text such as 'Dec-11' as the first day of that month, reading the year as 20yy."""
    return when(text.rlike(MONTH_YEAR_PATTERN), try_to_date(text, "MMM-yy"))


def correct_century(date: Column, max_year: int) -> Column:
    """Subtract 100 years from a date whose two-digit year was parsed as later than `max_year`."""
    return add_months(date, when(F.year(date) > max_year, -1200).otherwise(0))


def truncate_to_hour(ts: Column) -> Column:
    """Truncate a timestamp to the hour, avoiding the time zone conversion in Spark's date_trunc."""
    return ts - make_dt_interval(mins=minute(ts), secs=date_part(lit("SECOND"), ts))


def hundredths_of_hours(start: Column, end: Column) -> Column:
    """Return the duration from `start` to `end` in hundredths of an hour, rounded half to even.

    Integer results sum exactly, regardless of row order.
    """
    return rint((end - start).cast("long") / 36).cast("long")
