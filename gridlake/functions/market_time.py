"""Market-time helpers.

The market runs on fixed UTC+10 with no daylight saving. Interval text lands in
ISO 8601 form, usually with an offset; text without an offset is market time.
Every helper here is pure column arithmetic, so results never depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed offset of market time from UTC.
MARKET_OFFSET = "+10:00"
MARKET_OFFSET_SECONDS = 10 * 3600

# `yyyy-MM-ddTHH:mm:ss`, optionally followed by `Z` or `+HH:mm` / `-HH:mm`.
ISO_INTERVAL_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?\z"
_LENGTH_WITHOUT_ZONE = len("yyyy-MM-ddTHH:mm:ss")


def parse_interval(text: Column | str) -> Column:
    """Instant (TIMESTAMP) named by interval text, or null when it is bad.

    The text is trimmed; an impossible date or time, or any other shape,
    gives null. Text without an offset is read as market time. The pattern
    admits one shape only, so a cast reads it, several times faster than a
    parser with a format.
    """
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    zoned = F.when(F.length(t) == _LENGTH_WITHOUT_ZONE, F.concat(t, F.lit(MARKET_OFFSET))).otherwise(t)
    return F.when(t.rlike(ISO_INTERVAL_PATTERN), zoned.try_cast("timestamp"))


def market_time(instant: Column | str) -> Column:
    """Wall-clock market time (TIMESTAMP_NTZ) of an instant.

    Adds the instant's microseconds since the epoch, shifted by the market
    offset, to the naive epoch; naive arithmetic involves no time zone.
    """
    c = F.col(instant) if isinstance(instant, str) else instant
    micros = F.unix_micros(c) + F.lit(MARKET_OFFSET_SECONDS * 1_000_000)
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def market_date(instant: Column | str) -> Column:
    """Market calendar date of an instant."""
    return F.to_date(market_time(instant))


def market_hour(instant: Column | str) -> Column:
    """Market hour of day (0-23) of an instant."""
    return F.hour(market_time(instant))


def month_start(date: Column | str) -> Column:
    """First day of the month of a date."""
    c = F.col(date) if isinstance(date, str) else date
    return F.trunc(c, "month")


def with_market_parts(df, instant_col: str = "interval_start"):
    """Add market_time, market_date and market_hour derived from an instant column."""
    mt = market_time(instant_col)
    return (
        df.withColumn("market_time", mt)
        .withColumn("market_date", F.to_date("market_time"))
        .withColumn("market_hour", F.hour("market_time").cast("int"))
    )
