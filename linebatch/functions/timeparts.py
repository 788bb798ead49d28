"""Time bucketing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000


def hour_start(c: str | Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour.

    ``date_trunc`` works in the session time zone, which is wrong for zones
    with a non-whole-hour offset; integer arithmetic on epoch microseconds is not.
    """
    col = F.col(c) if isinstance(c, str) else c
    micros = F.unix_micros(col)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))
