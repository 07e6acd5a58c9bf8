"""Column expressions for scoring times stored as ISO strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_key(iso_time: Column | str) -> Column:
    """The day of an ISO time string: its first 10 characters (yyyy-MM-dd)."""
    return F.substring(_col(iso_time), 1, 10)


def iso_local_time(iso_time: Column | str) -> Column:
    """An ISO 'yyyy-MM-ddTHH:mm:ss[.ffffff]' string as a zone-free timestamp.

    A missing fraction means zero.  Used for ordering, where the session zone
    must not matter.
    """
    return _col(iso_time).try_cast("timestamp_ntz")


def iso_session_time(iso_time: Column | str) -> Column:
    """The same wall-clock time as a timestamp in the session time zone."""
    return _col(iso_time).try_cast("timestamp")


def iso_string(ts: Column | str) -> Column:
    """A timestamp as 'yyyy-MM-ddTHH:mm:ss.ffffff' in the session zone."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
