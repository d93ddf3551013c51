"""Time expressions: replay batches, arrival days and issue times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickband.config import BATCH_MICROS

_ISO_SECONDS = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"
_SPACE_MILLIS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$"


def batch_id(ts: Column, batch_micros: int = BATCH_MICROS) -> Column:
    """Trigger batch of an arrival time: floor(epoch microseconds / batch length)."""
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(batch_micros))) / F.lit(batch_micros)).cast("bigint")


def batch_start_millis(batch: Column, batch_micros: int = BATCH_MICROS) -> Column:
    """Start of a trigger batch in epoch milliseconds."""
    return batch * F.lit(batch_micros // 1000)


def batch_start(batch: Column, batch_micros: int = BATCH_MICROS) -> Column:
    """Start of a trigger batch as a timestamp."""
    return F.timestamp_micros(batch * F.lit(batch_micros))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def issue_time(text: Column) -> Column:
    """Issue time text read as UTC in either stored form, else null.

    The two forms are ``YYYY-MM-DDTHH:MM:SS`` and ``YYYY-MM-DD HH:MM:SS.mmm``;
    any other text, or an impossible date, has no issue time.
    """
    iso = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    spaced = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ss.SSSX"))
    return F.when(text.rlike(_ISO_SECONDS), iso).when(text.rlike(_SPACE_MILLIS), spaced)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
