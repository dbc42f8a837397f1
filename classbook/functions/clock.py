"""Time-of-day and calendar helpers.

Times of day are stored as integer seconds since midnight (``time_s``); weekdays
are Monday = 0 to Sunday = 6, which is Spark's ``weekday``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A 24-hour time with two digits per part.
HMS_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
# The same, with the seconds optional.
HM_OPT_S_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"
# A calendar date written as YYYY-MM-DD.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

SECONDS_PER_DAY = 86400


def hms_to_seconds(text: Column, allow_no_seconds: bool = False) -> Column:
    """Seconds since midnight of an ``HH:MM:SS`` string (or ``HH:MM`` when allowed); null if invalid."""
    pattern = HM_OPT_S_PATTERN if allow_no_seconds else HMS_PATTERN
    seconds = F.when(F.length(text) == 8, F.substring(text, 7, 2).cast("int")).otherwise(F.lit(0))
    value = F.substring(text, 1, 2).cast("int") * 3600 + F.substring(text, 4, 2).cast("int") * 60 + seconds
    return F.when(text.rlike(pattern), value)


def parse_iso_date(text: Column) -> Column:
    """The date of a ``YYYY-MM-DD`` string if that day exists, else null."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def start_timestamp(date_col: Column | str = "class_date", time_col: Column | str = "time_s") -> Column:
    """Start of a class as a time-zone-free timestamp: its date plus its seconds since midnight."""
    date_col = F.col(date_col) if isinstance(date_col, str) else date_col
    time_col = F.col(time_col) if isinstance(time_col, str) else time_col
    return F.timestamp_add("SECOND", time_col, date_col.cast("timestamp_ntz"))


def calendar(spark: SparkSession, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """One row per date in ``[from_date, to_date]`` with its Monday-0 weekday.

    The range is a parameter, so its size is bounded by the caller's range, not by the data.
    """
    days = (to_date - from_date).days
    frame = spark.range(0, max(days + 1, 0)).select(
        F.date_add(F.lit(from_date), F.col("id").cast("int")).alias("due_date"))
    return frame.withColumn("weekday", F.weekday("due_date"))


def to_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
