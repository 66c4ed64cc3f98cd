"""Timestamp parsing and date arithmetic.

Every timestamp in this library is a ``timestamp_ntz`` in the customer's local time. Nothing here depends on the
session time zone, so results are the same on every cluster, even for times in a daylight saving gap.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnscore.functions.expressions import as_column, bind_once

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_OFFSET = r"Z|[+-][0-9]{2}:[0-9]{2}"
_TIMESTAMP_PATTERN = rf"\A({_DATE}(?:\z|{_TIME_OF_DAY}))({_OFFSET})?\z"

# Unix epoch seconds for 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def parse_time(text: Column | str, pattern: str | None = None) -> Column:
    """Parse an ISO string as ``timestamp_ntz``, ignoring any UTC offset. Malformed or invalid dates return null.

    Pass a Spark datetime ``pattern`` to parse other formats.
    """
    if pattern:
        instant = F.try_to_timestamp(
            F.concat(as_column(text), F.lit(" Z")), F.lit(f"{pattern} X")
        )
        return bind_once(
            instant,
            lambda ts: F.when(
                F.unix_seconds(ts).between(*_EPOCH_SECONDS_RANGE), _to_utc_ntz(ts)
            ),
        )
    return F.regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def parse_time_strictly(text: Column | str, pattern: str | None = None) -> Column:
    """Like ``parse_time``, but fail the job on an invalid timestamp. Null input returns null."""
    text = as_column(text)
    parse_error = F.when(
        text.isNotNull(), F.raise_error(F.concat(F.lit("Not a valid time: "), text))
    )
    return F.coalesce(parse_time(text, pattern), parse_error)


def parse_time_as_utc(text: Column | str) -> Column:
    """Parse an ISO string and normalise it to UTC using its offset, for comparisons across time zones."""
    offset = F.regexp_extract(text, _TIMESTAMP_PATTERN, 2).try_cast(
        "interval hour to minute"
    )
    return parse_time(text) - F.coalesce(offset, F.make_dt_interval())


def _to_utc_ntz(instant: Column) -> Column:
    return time_literal(datetime(1970, 1, 1)) + (
        F.unix_micros(instant) * F.expr("INTERVAL '0.000001' SECOND")
    )


def time_literal(moment: datetime | str | None) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` would interpret a ``datetime`` in the system time zone."""
    text = (
        moment.replace(tzinfo=None).isoformat()
        if isinstance(moment, datetime)
        else moment
    )
    return F.lit(text).cast("timestamp_ntz")


def calendar_features(timestamp: Column | str) -> dict[str, Column]:
    """Return the six calendar features of a timestamp, keyed by column name."""
    return {
        "transaction_hour": F.hour(timestamp),
        "transaction_day": F.dayofmonth(timestamp),
        "transaction_month": F.month(timestamp),
        "transaction_year": F.year(timestamp),
        "minutes_since_midnight": F.hour(timestamp) * 60 + F.minute(timestamp),
        "is_weekend": (F.weekday(timestamp) >= 5).cast("int"),
    }


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Count the 24-hour periods from start to end, rounded down: a difference of -6 hours returns -1, not 0."""
    elapsed = as_column(end) - as_column(start)
    days = F.extract(F.lit("DAY"), elapsed)
    return (days - (elapsed < F.make_dt_interval(days)).cast("int")).cast("bigint")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would depend on the session time zone."""
    return as_column(timestamp).cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def month_number(timestamp: Column | str) -> Column:
    """Return a month index that is consecutive across years."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def month_start(month_index: Column | str) -> Column:
    """Convert a ``month_number`` index to midnight on the first day of that month."""
    month_index = as_column(month_index)
    return F.make_date(
        F.floor(month_index / 12).cast("int"), month_index % 12 + 1, F.lit(1)
    ).cast("timestamp_ntz")
