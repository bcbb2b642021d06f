"""Column expressions for event time.

Times travel as ``timestamp`` columns; arithmetic on them goes through epoch
milliseconds, which is exact because the tables hold whole milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp (rounded down)."""
    return F.unix_millis(_col(ts))


def parse_duration_ms(duration: str | int) -> int:
    """``"10 seconds"``, ``"2 s"``, ``"500 ms"``, ``"30 minutes"`` or an int (ms)."""
    if isinstance(duration, int):
        return duration
    text = duration.strip().lower()
    number, _, unit = text.partition(" ")
    value = float(number)
    unit = unit.strip()
    scale = {
        "ms": 1, "millisecond": 1, "milliseconds": 1,
        "s": 1000, "sec": 1000, "second": 1000, "seconds": 1000,
        "m": 60_000, "min": 60_000, "minute": 60_000, "minutes": 60_000,
        "h": 3_600_000, "hour": 3_600_000, "hours": 3_600_000,
        "d": 86_400_000, "day": 86_400_000, "days": 86_400_000,
    }[unit]
    return int(value * scale)
