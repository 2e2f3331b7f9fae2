"""Time expressions.

Wire timestamps are ISO-8601 strings with a UTC offset (``+00:00`` or ``Z``).
Parsing is strict: a bare date, an epoch number or an out-of-range field gives
null instead of a guessed instant.  Hour flooring works on epoch microseconds,
so it is the UTC hour whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with seconds, optional fraction and a mandatory offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_SECOND = 1_000_000


def parse_instant(text: Column) -> Column:
    """ISO-8601 text with offset -> timestamp; null when empty or unparsable."""
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(text))


def utc_hour(ts: Column) -> Column:
    """Floor a timestamp to its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def iso_utc(ts: Column, always_fraction: bool = False) -> Column:
    """Render an instant as ``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00``.

    The fraction is omitted when it is zero unless ``always_fraction``.  The
    session must be pinned to UTC (see ``tidewatch.session.use_utc``).
    """
    seconds = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_SECOND))
    frac_text = F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))
    if always_fraction:
        body = F.concat(seconds, frac_text)
    else:
        body = F.concat(seconds, F.when(frac != 0, frac_text).otherwise(F.lit("")))
    return F.when(ts.isNotNull(), F.concat(body, F.lit("+00:00")))
