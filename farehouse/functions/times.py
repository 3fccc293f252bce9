"""Timestamp and duration functions. All results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
START_OF_YEAR_1 = -62_135_596_800
START_OF_YEAR_2100 = 4_102_444_800
END_OF_YEAR_9999 = 253_402_300_799

_LOCAL_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}[+-]\d\d:\d\d\z"
_LOCAL_HOUR_PATTERN = r"\A\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):"
_DURATION_PATTERN = r"\AP(?=T?\d)(?:\d{1,4}D)?(?:T(?:\d{1,4}H)?(?:\d{1,4}M)?)?\z"


def format_epoch_seconds(
    epoch_seconds: Column, time_zone: Column | str | None = None
) -> Column:
    """Format as `yyyy-MM-dd HH:mm:ss` in `time_zone` (default UTC); null outside years 1 to 9999."""
    timestamp = F.timestamp_add(
        "SECOND", epoch_seconds, F.expr("timestamp_ntz'1970-01-01 00:00:00'")
    )
    if time_zone is not None:
        timestamp = F.convert_timezone(F.lit("UTC"), F.lit(time_zone), timestamp)
    return F.when(
        epoch_seconds.between(START_OF_YEAR_1, END_OF_YEAR_9999),
        timestamp.cast("string"),
    )


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def parse_epoch_millis(local_time: Column) -> Column:
    """Parse a timestamp with offset, such as `2024-03-10T06:15:00.000-05:00`, to epoch millis."""
    return F.when(
        local_time.rlike(_LOCAL_TIME_PATTERN),
        F.unix_millis(local_time.try_cast("timestamp")),
    )


def parse_local_hour(local_time: Column) -> Column:
    """Extract the hour from a local timestamp string without applying its UTC offset."""
    return F.when(
        local_time.rlike(_LOCAL_HOUR_PATTERN),
        F.substring(local_time, 12, 2).try_cast("int"),
    )


def is_duration(text: Column) -> Column:
    """Check that the text is an ISO 8601 duration of days, hours and minutes, such as `P1DT2H`."""
    return text.rlike(_DURATION_PATTERN)


def parse_duration_minutes(duration: Column) -> Column:
    """Parse an ISO 8601 duration to total minutes; null if it fails `is_duration`."""

    def parse_component(unit: str, preceding_designators: str) -> Column:
        digits = F.substring_index(duration, unit, 1)
        for designator in preceding_designators:
            digits = F.substring_index(digits, designator, -1)
        return F.when(duration.contains(unit), digits.try_cast("int")).otherwise(0)

    hours = parse_component("D", "P") * 24 + parse_component("H", "T")
    return F.when(is_duration(duration), hours * 60 + parse_component("M", "TH"))


def is_iana_zone(spark: SparkSession, name: Column) -> Column:
    """Check that `name` is an IANA time zone ID, rather than an offset or a misspelling."""
    java = spark._jvm.java
    java_zone_ids = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    # Java's list includes the non-IANA SystemV zones and omits three fixed-offset IANA zones.
    iana_zone_ids = [
        zone for zone in java_zone_ids if not zone.startswith("SystemV/")
    ] + ["EST", "HST", "MST"]
    return F.array_contains(F.split(F.lit(" ".join(iana_zone_ids)), " "), name)
