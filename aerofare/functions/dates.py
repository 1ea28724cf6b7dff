"""Date and time conversions used by the silver layer and fare analytics."""

from pyspark.sql import Column, functions as F

# A leading year-month-day; month and day may have one or two digits.
_YMD = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"


def parse_date(text: Column) -> Column:
    """Date of a value that starts with year-month-day, ignoring any suffix.

    ``2022-04-17 00:00:00`` and ``2022-4-7`` parse; impossible dates
    (``2022-02-30``), empty text, junk and NULL give NULL. Never fails.
    """
    prefix = F.regexp_extract(text, _YMD, 0)
    return F.when(prefix != "", F.try_to_date(prefix, "yyyy-M-d"))


def utc_day(time) -> Column:
    """The date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))


def epoch_to_utc_text(seconds: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of an epoch second in UTC; NULL for NULL.

    Computed arithmetically so the result does not depend on the session
    time zone. Values too far out for a date give NULL rather than failing.
    """
    days = F.floor(seconds / F.lit(86400))
    rest = seconds - days * F.lit(86400)
    day = F.date_add(F.lit("1970-01-01").cast("date"), days.try_cast("int"))
    clock = F.format_string(
        "%02d:%02d:%02d",
        (rest / 3600).cast("int"),
        ((rest % 3600) / 60).cast("int"),
        (rest % 60).cast("int"),
    )
    return F.when(day.isNotNull(), F.concat_ws(" ", day.cast("string"), clock))
