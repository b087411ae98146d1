"""Time helpers: epoch buckets, millisecond arithmetic and text formats.

Buckets are computed on epoch microseconds, so they are UTC-aligned and do not
depend on the session time zone. Text formatting does depend on it; queries
pin the session to UTC first (see ``kestrel.session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ISO_Z = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z\z"
_SPACE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since the epoch (sub-millisecond part dropped)."""
    return F.unix_millis(ts)


def bucket_start(ts: Column, width_seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_seconds`` holding ``ts``."""
    micros = F.unix_micros(ts)
    width = F.lit(int(width_seconds) * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def format_iso_micros(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.ffffffZ`` in UTC."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def format_time_of_day(ts: Column) -> Column:
    """``HH:MM:SS`` in UTC."""
    return F.date_format(ts, "HH:mm:ss")


def parse_emission_time(text: Column) -> Column:
    """Emission time of a feature record, read as UTC; null when unreadable.

    Accepts ``YYYY-MM-DDTHH:MM:SS[.fraction]Z`` and the zoneless
    ``YYYY-MM-DD HH:MM:SS[.fraction]`` (fraction of up to nine digits, kept to
    microseconds).
    """
    iso = F.when(text.rlike(_ISO_Z), text).when(
        text.rlike(_SPACE), F.concat(F.regexp_replace(text, " ", "T"), F.lit("Z"))
    )
    micros_text = F.regexp_replace(iso, r"(\.[0-9]{1,6})[0-9]*Z$", "$1Z")
    return micros_text.try_cast(T.TimestampType())


def millis_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in milliseconds as a double (microseconds kept)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast(T.DoubleType()) / 1000.0
