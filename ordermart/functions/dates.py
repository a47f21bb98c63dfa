"""Date and timestamp expressions. Dates are in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.text import non_empty_or

SECONDS_PER_DAY = 86_400

# Groups: year, month, day, hours, minutes, seconds, fraction, offset. Separators are optional.
_ISO_8601 = (
    r"\A(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)


def parse_timestamp(text: Column | str) -> Column:
    """Parse ISO 8601 text, or return null if invalid. Offset defaults to UTC and time to midnight."""

    def extract_group(index: int, default: str = "00") -> Column:
        return non_empty_or(F.regexp_extract(text, _ISO_8601, index), F.lit(default))

    date_str = F.concat_ws("-", extract_group(1), extract_group(2), extract_group(3))
    time_str = F.concat_ws(":", extract_group(4), extract_group(5), extract_group(6))
    return F.concat(
        date_str,
        F.lit("T"),
        time_str,
        F.lit("."),
        extract_group(7),
        extract_group(8, "Z"),
    ).try_cast("timestamp")


def utc_day(timestamp_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_DAY)
    )


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month, a cheaper grouping key than the formatted label."""
    return F.trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as YYYY-MM."""
    return F.date_format(date_col, "yyyy-MM")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential index that increments by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def calendar_parts(date_col: Column | str) -> dict[str, Column]:
    """Return the year, quarter and month columns of a date, for use with `withColumns`."""
    return {
        "year": F.year(date_col),
        "quarter": F.quarter(date_col),
        "month": F.month(date_col),
    }
