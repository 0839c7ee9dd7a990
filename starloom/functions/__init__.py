"""Column expressions used by the warehouse jobs.

All of them are built from Spark's own SQL functions, so they run inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator placed between hashed fields.
HASH_SEPARATOR = "||"

# A bare year, a year and month, or a full date; nothing else is a date here.
LOOSE_DATE_PATTERN = r"^[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?\z"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0) -> datetime:
    """A timezone-aware UTC instant (independent of the session time zone)."""
    return datetime(year, month, day, hour, minute, second, tzinfo=timezone.utc)


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and no-break spaces stay."""
    return F.trim(_c(c))


def trim_blanks(c) -> Column:
    """Remove leading and trailing spaces and tabs, in any mixture."""
    return F.btrim(_c(c), F.lit(" \t"))


def normalize(c) -> Column:
    """Trim spaces, then lower-case (Unicode)."""
    return F.lower(F.trim(_c(c)))


def strip_characters(c, chars: str) -> Column:
    """Delete every occurrence of the given characters; spaces are not collapsed."""
    return F.translate(_c(c), chars, "")


def hyphens_to_spaces(c) -> Column:
    """Turn each hyphen into one space."""
    return F.regexp_replace(_c(c), "-", " ")


def strip_fc_suffix(c) -> Column:
    """Remove a final 'fc' that follows whitespace, together with the whitespace."""
    return F.regexp_replace(_c(c), r"\s+fc$", "")


def clean_venue(c) -> Column:
    """Normalized venue with apostrophes and hyphens deleted."""
    return strip_characters(normalize(c), "'-")


def clean_position(c) -> Column:
    """Normalized playing position with hyphens turned into spaces."""
    return hyphens_to_spaces(normalize(c))


def clean_club_name(c) -> Column:
    """Scorer-style club name: normalized, final ' fc' removed, '&' and '-' deleted."""
    return strip_characters(strip_fc_suffix(normalize(c)), "&-")


def parse_loose_date(c) -> Column:
    """Parse 'YYYY', 'YYYY-MM' or 'YYYY-MM-DD' (after trimming spaces) to a date.

    Missing month and day parts are 1. Anything else, including impossible
    calendar dates, becomes NULL whatever the session's ANSI setting.
    """
    text = F.trim(_c(c))
    return F.when(text.rlike(LOOSE_DATE_PATTERN), text.try_cast("date"))


def record_hash(*cols) -> Column:
    """Lower-case hex SHA-256 of the fields as text joined by '||'.

    NULL fields are skipped (so different states can share a hash); dates
    render as YYYY-MM-DD. Column order matters.
    """
    return F.sha2(F.concat_ws(HASH_SEPARATOR, *[_c(x).cast("string") for x in cols]), 256)


def null_safe_differs(left: Column, right: Column) -> Column:
    """True when values differ, counting NULL against a value as a difference."""
    return ~left.eqNullSafe(right)


def any_differs(pairs) -> Column:
    """OR of :func:`null_safe_differs` over (left, right) column pairs."""
    cond = F.lit(False)
    for left, right in pairs:
        cond = cond | null_safe_differs(left, right)
    return cond


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / 86400).cast("int"))


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds, as a double (microsecond precision)."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))).cast("double") / 1e6


def sha256_first_hex(c) -> Column:
    """First hexadecimal digit of the SHA-256 of a value's decimal text."""
    return F.substring(F.sha2(_c(c).cast("string"), 256), 1, 1)
