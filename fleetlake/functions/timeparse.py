"""Column functions for event time: parse ISO-8601 text and take UTC days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted time text: a date, or a date and time joined by T or a space, with
# optional seconds and fraction, and an optional zone Z or +hh:mm / -hh:mm.
# Groups: date, hh:mm, :ss, .fraction, zone.
ISO_8601_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(?:(:\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$"
)


def time_parts(text: Column | str) -> Column:
    """The five parts of accepted time text as an array (date, hh:mm, :ss,
    .fraction, zone; empty where absent), or null for other text. One pass
    of the pattern splits the text."""
    s = F.col(text) if isinstance(text, str) else text
    return F.when(s.rlike(ISO_8601_PATTERN), F.split(F.regexp_replace(s, ISO_8601_PATTERN, "$1|$2|$3|$4|$5"), r"\|"))


def _part(parts: Column, index: int, default: str | None = None) -> Column:
    found = parts[index]
    return found if default is None else F.coalesce(F.nullif(found, F.lit("")), F.lit(default))


def time_from_parts(parts: Column | str) -> Column:
    """The instant of split time text: the text is rebuilt in one full form
    (date, T, hh:mm:ss, fraction, zone; midnight and UTC where absent) and
    ``try_to_timestamp`` rejects impossible values such as 30 February."""
    p = F.col(parts) if isinstance(parts, str) else parts
    full = F.concat(
        _part(p, 0), F.lit("T"), _part(p, 1, "00:00"), _part(p, 2, ":00"), _part(p, 3), _part(p, 4, "Z")
    )
    return F.try_to_timestamp(full)


def parse_event_time(text: Column | str) -> Column:
    """Parse ISO-8601 time text into a timestamp, or null.

    Digits past the sixth of a fraction are dropped, a zone is respected and
    text without one is UTC whatever the session zone; a date alone is
    midnight. Impossible dates, epoch seconds, other layouts and empty text
    give null and never raise.
    """
    return time_from_parts(time_parts(text))


def utc_date(ts: Column | str) -> Column:
    """Calendar day of an instant; jobs run with a UTC session zone."""
    return F.to_date(ts)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole and fractional seconds (may be negative)."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(1_000_000.0)
