"""Lenient wall-clock timestamp parsing.

Accepted texts: ``yyyy-MM-dd`` or ``yyyy/MM/dd`` (a real calendar date),
optionally followed by ``T`` or one space and ``HH:mm:ss`` (a real time), an
optional fraction of a second and an optional zone offset (``+08:00``,
``-05:00`` or ``Z``). The offset is ignored: the result is the wall-clock time
as written, as ``timestamp_ntz``. A date alone means midnight. Anything else
gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplytics.functions.bind import let

DATE_TIME_PATTERN = (
    r"^(\d{4})([-/])(\d{2})\2(\d{2})"
    r"(?:[T ]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(\.\d+)?(?:Z|[+-]\d{2}:\d{2})?)?\z"
)


def parse_wallclock(text: Column | str, pattern: str = DATE_TIME_PATTERN) -> Column:
    """Parse ``text`` into a ``timestamp_ntz``; unreadable text gives null.

    One regular-expression match validates the layout; the fields then sit at
    fixed positions, and ``try_make_timestamp_ntz`` rejects impossible dates.
    """
    text = F.col(text) if isinstance(text, str) else text
    return let(text, lambda t: _parse(t, pattern))


def _parse(text: Column, pattern: str) -> Column:
    def num(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    has_time = F.length(text) >= 19
    second = F.concat(F.substring(text, 18, 2),
                      F.substring(F.regexp_extract(text, r"^.{19}(\.\d+)", 1), 1, 7))
    ts = F.try_make_timestamp_ntz(
        num(1, 4), num(6, 2), num(9, 2),
        F.when(has_time, num(12, 2)).otherwise(F.lit(0)),
        F.when(has_time, num(15, 2)).otherwise(F.lit(0)),
        F.when(has_time, second.cast("decimal(16,6)")).otherwise(F.lit(0).cast("decimal(16,6)")))
    return F.when(text.rlike(pattern), ts)


def wallclock_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 of a wall-clock time as a double, exact to the microsecond."""
    return (F.unix_date(F.to_date(ts)).cast("double") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60
            + F.extract(F.lit("SECOND"), ts).cast("double"))
