"""Times of day and durations held as seconds, and their text forms.

Two conventions live side by side and must not be mixed:

* UTC times and durations use floor division: hours accumulate past 24, a missing value
  shows as ``00:00:00`` and -1 s shows as ``-1:59:59``.
* Local times keep the sign of the shifted value (a remainder that takes the dividend's
  sign) and are written as an optional ``-`` and the ``HH:MM:SS`` of the magnitude, so
  02:00 UTC at offset -5 is ``-03:00:00``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86400


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _hms(s: Column) -> Column:
    """``%02d:%02d:%02d`` of floor hours, minutes and seconds of a non-NULL second count."""
    return F.format_string(
        "%02d:%02d:%02d",
        F.floor(s / F.lit(3600)),
        F.floor(F.pmod(s, F.lit(3600)) / F.lit(60)),
        F.pmod(s, F.lit(60)),
    )


def format_duration(seconds) -> Column:
    """Seconds as ``HH:MM:SS`` with days added into the hours; NULL gives ``00:00:00``."""
    s = F.coalesce(_c(seconds).cast("bigint"), F.lit(0).cast("bigint"))
    return _hms(s)


def format_duration_wrapped(seconds) -> Column:
    """Seconds as a clock time wrapped at 24 hours (-1 gives ``23:59:59``)."""
    s = F.coalesce(F.pmod(_c(seconds).cast("bigint"), F.lit(DAY_SECONDS)), F.lit(0).cast("bigint"))
    return _hms(s)


def format_days_text(seconds) -> Column:
    """Seconds as ``D days HH:MM:SS`` with D = floor(s / 86400); NULL stays NULL."""
    s = _c(seconds).cast("bigint")
    days = F.floor(s / F.lit(DAY_SECONDS))
    return F.when(
        s.isNotNull(),
        F.concat(days.cast("string"), F.lit(" days "), _hms(F.pmod(s, F.lit(DAY_SECONDS)))),
    )


# Optional "D days " (or "D day "), then [-]H:MM:SS with optional fraction, as durations are
# commonly printed; the sign of a bare clock applies to the whole value.
_DURATION_PATTERN = (
    r"^\s*(?:(-?\d+)\s+days?,?\s+)?(-?)(\d+):([0-5]?\d):([0-5]?\d)(?:\.\d*)?\s*$"
)


def parse_duration(text) -> Column:
    """Duration text such as ``0 days 20:38:00`` or ``49:15:00`` as seconds (bigint).

    Fractions of a second are dropped; text that is not a duration gives NULL.
    """
    t = _c(text).cast("string")
    ok = t.rlike(_DURATION_PATTERN)

    def part(i: int) -> Column:
        return F.regexp_extract(t, _DURATION_PATTERN, i)

    days = F.when(part(1) == "", F.lit("0")).otherwise(part(1)).try_cast("bigint")
    clock = (
        part(3).try_cast("bigint") * 3600
        + part(4).try_cast("bigint") * 60
        + part(5).try_cast("bigint")
    )
    signed_clock = F.when(part(2) == "-", -clock).otherwise(clock)
    return F.when(ok, days * F.lit(DAY_SECONDS) + signed_clock).cast("bigint")


def local_seconds(utc_seconds, tz_offset_hours) -> Column:
    """Local time of day: ``(utc + offset * 3600)`` remainder 86400, keeping the sign.

    Spark's ``%`` takes the sign of the dividend (``pmod`` would not). A NULL offset gives NULL.
    """
    shift = F.rint(_c(tz_offset_hours) * F.lit(3600.0)).cast("bigint")
    return (_c(utc_seconds).cast("bigint") + shift) % F.lit(DAY_SECONDS)


def format_signed_clock(seconds) -> Column:
    """Signed seconds as an optional ``-`` and the ``HH:MM:SS`` of the magnitude; NULL stays NULL."""
    s = _c(seconds).cast("bigint")
    sign = F.when(s < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(s.isNotNull(), F.concat(sign, _hms(F.abs(s))))
