"""UTC timestamp truncation, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_MICROS = 3600 * 1_000_000
_DAY_MICROS = 24 * _HOUR_MICROS


def _round_down(timestamp: Column | str, unit_micros: int) -> Column:
    micros = F.unix_micros(timestamp)
    return micros - F.pmod(micros, F.lit(unit_micros))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(_round_down(timestamp, _HOUR_MICROS))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        (_round_down(timestamp, _DAY_MICROS) / _DAY_MICROS).cast("int")
    )
