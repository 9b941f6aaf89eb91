"""UTC date and time slot helpers. Epoch arithmetic keeps them independent of the session time zone."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
)

MINUTE = 60
SLOT = 10 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS = 1_000_000


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of ``seconds`` between the epoch and ``timestamp``."""
    return floor(unix_seconds(timestamp) / seconds)


def slot_start(timestamp: Column | str, seconds: int = SLOT) -> Column:
    """Return the start of the slot containing ``timestamp``. Slots are aligned to the UTC hour."""
    return timestamp_seconds(period_number(timestamp, seconds) * seconds)


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of ``timestamp``, from 0 to 23."""
    return pmod(period_number(timestamp, HOUR), lit(24)).cast("int")


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def to_epoch_day(date_str: str) -> int:
    """Convert ``yyyy-MM-dd`` to days since the epoch. Supports years before ``datetime.MINYEAR``."""
    return int(np.datetime64(date_str, "D").astype(int))


def from_epoch_day(epoch_day: int) -> str:
    """Convert days since the epoch to ``yyyy-MM-dd``; the inverse of :func:`to_epoch_day`."""
    return str(np.datetime64(epoch_day, "D"))
