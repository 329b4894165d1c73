"""UTC calendar buckets that do not depend on the session time zone.

``date_trunc`` and ``to_date`` follow ``spark.sql.session.timeZone``; the
jobs report by UTC hour and UTC day whatever the session is set to, so they
bucket on seconds since the epoch instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of the timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour_of_day(ts: Column) -> Column:
    """The hour of the UTC day, 0 to 23."""
    return F.pmod(F.floor(F.unix_seconds(ts) / 3600), F.lit(24)).cast("int")
