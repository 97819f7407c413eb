"""UTC arithmetic on `timestamp_ntz` that is independent of the session time zone.

`date_trunc`, `unix_timestamp` and Python datetime literals all convert through the session time
zone, which shifts timestamps that fall in a daylight-saving gap. These expressions avoid that.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
HOURS_PER_WEEK = 168

EPOCH = datetime(1970, 1, 1)
SECONDS_BEFORE_EPOCH = (EPOCH - datetime.min) // SECOND

# ISO 8601: date, T or a space, time, optional fraction, optional Z or offset.
_ISO_DATE_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"


def resolve_utc_time(clock: datetime | None = None) -> datetime:
    """Return `clock` as a naive UTC datetime, defaulting to the current time."""
    clock = clock or datetime.now(timezone.utc)
    return (
        clock.astimezone(timezone.utc).replace(tzinfo=None) if clock.tzinfo else clock
    )


def time_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal that Spark constant-folds and pushes down to Parquet scans."""
    return F.lit(resolve_utc_time(timestamp).isoformat()).cast("timestamp_ntz")


def convert_timestamps_to_utc(df: DataFrame) -> DataFrame:
    """Convert `timestamp` columns to UTC `timestamp_ntz`; a cast would use the session time zone."""
    timestamp_columns = [
        field.name for field in df.schema if field.dataType == TimestampType()
    ]
    if not timestamp_columns:
        return df
    epoch = time_literal(EPOCH)
    microsecond = F.lit(timedelta(microseconds=1))
    return df.withColumns(
        {name: epoch + microsecond * F.unix_micros(name) for name in timestamp_columns}
    )


def parse_event_time(text: Column) -> Column:
    """Parse an ISO 8601 string to a UTC timestamp truncated to microseconds, or null if invalid.

    Strings without a time zone are treated as UTC.
    """
    sign = F.substring(text, -6, 1)
    offset = F.make_dt_interval(
        hours=F.substring(text, -6, 3).try_cast("int"),
        mins=F.concat(sign, F.substring(text, -2, 2)).try_cast("int"),
    )
    parsed_with_offset = (
        F.left(text, F.length(text) - 6).try_cast("timestamp_ntz") - offset
    )
    parsed_as_utc = F.substring_index(text, "Z", 1).try_cast("timestamp_ntz")
    return F.when(
        text.rlike(_ISO_DATE_TIME),
        F.when(sign.isin("+", "-"), parsed_with_offset).otherwise(parsed_as_utc),
    )


def epoch_seconds(timestamp: Column) -> Column:
    """Return whole seconds since the Unix epoch, rounded down."""
    # The cast truncates towards zero, so count from year 1, where truncating equals rounding down.
    return (timestamp - time_literal(datetime.min)).cast("long") - SECONDS_BEFORE_EPOCH


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def time_slot(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the slot of `width` containing `timestamp`; slot 0 starts at the epoch."""
    return F.floor(epoch_seconds(timestamp) / (width // SECOND))


def slot_start(slot: Column, width: timedelta) -> Column:
    """Return the start timestamp for a `time_slot` index."""
    return time_literal(EPOCH) + F.lit(width) * slot


def floor_time(timestamp: Column, width: timedelta) -> Column:
    """Round `timestamp` down to the start of its minute, hour or other slot of `width`."""
    return slot_start(time_slot(timestamp, width), width)


def event_day() -> Column:
    """Return the UTC date of `created_at`, aliased as `day`."""
    return F.col("created_at").cast("date").alias("day")


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday on or before `timestamp`."""
    day = timestamp.cast("date")
    return F.date_sub(day, F.weekday(day))


def in_period(timestamp: Column, start: datetime, end: datetime) -> Column:
    """Check whether `timestamp` is between `start` (inclusive) and `end` (exclusive)."""
    return (timestamp >= time_literal(start)) & (timestamp < time_literal(end))
