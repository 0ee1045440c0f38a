"""Strict date parsing and day arithmetic, independent of the session's time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss with optional fractional seconds of 1 to 6 digits. Year 0000 is not a valid calendar year.
TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
)


def parse_timestamp(text: Column) -> Column:
    """Parse text as ``timestamp_ntz``, returning null if the format is wrong or the date or time is invalid."""
    return F.when(
        text.rlike(rf"\A{TIMESTAMP_PATTERN}\z"), text.try_cast("timestamp_ntz")
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value in the system time zone."""
    return F.lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def whole_days_between(start: Column, end: Column) -> Column:
    """Return the number of 24-hour periods from ``start`` to ``end``, rounded down.

    Twelve hours gives 0 and minus one second gives -1, whereas ``datediff`` counts calendar day boundaries.
    """
    elapsed = end - start
    truncated_days = F.extract(F.lit("DAY"), elapsed)
    return (
        truncated_days - (elapsed < F.make_dt_interval(truncated_days)).cast("int")
    ).cast("long")
