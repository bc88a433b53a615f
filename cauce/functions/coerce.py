"""Typing rules for raw text, bytes and floating values.

All functions map Columns to Columns built from Spark's own expressions, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent ("12.5", "-.5", "1e3").
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Outer white space, Unicode-aware.
OUTER_SPACE = r"(?U)^\s+|\s+$"
# Exactly yyyy-MM-ddTHH:mm:ss.
ISO_SECONDS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
ISO_SECONDS_PATTERN = "yyyy-MM-dd'T'HH:mm:ss"
# A date, then maybe a time after "T" or a space, maybe with seconds and a fraction, and then maybe an offset.
INSTANT_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?) ?(?:(Z)|([+-][0-9]{2}):?([0-9]{2}))?)?$"


def strip_outer_space(col: Column) -> Column:
    return F.regexp_replace(col, OUTER_SPACE, "")


def number_from_text(col: Column) -> Column:
    """Decimal text to double; junk, blanks, 'NaN', '12,50' and '1d' become null.

    Spark's own string cast accepts Java suffixes such as '1d', so the text is
    checked against a strict pattern before the cast.
    """
    text = strip_outer_space(col)
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def decimal_from_text(col: Column) -> Column:
    """Like :func:`number_from_text`, but exact: 20 digits before the point and 18 after it."""
    text = strip_outer_space(col)
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("decimal(38,18)"))


def nan_to_null(col: Column) -> Column:
    return F.when(~F.isnan(col), col)


def flag_from_bytes(col: Column) -> Column:
    """BIT(n) bytes read as a big-endian unsigned integer: non-zero is true, zero or null false.

    A big-endian integer is non-zero exactly when one of its hex digits is, which
    holds for any byte length without overflow.
    """
    return F.coalesce(F.hex(col).rlike("[1-9A-F]"), F.lit(False))


def timestamp_from_iso_seconds(col: Column) -> Column:
    """Text exactly ``yyyy-MM-ddTHH:mm:ss`` to a timestamp in the session zone; anything else null.

    ``try_to_timestamp`` keeps impossible dates (Feb 30) from failing the job under ANSI mode.
    """
    return F.when(col.rlike(ISO_SECONDS_TEXT), F.try_to_timestamp(col, F.lit(ISO_SECONDS_PATTERN)))


def instant_from_text(col: Column) -> Column:
    """Text of a point in time, in any common ISO form, to a timestamp; anything else null, never an error.

    A space may stand for the "T", and seconds, fraction, or the whole time of day may
    be missing. Text without an offset is UTC, whatever the session's zone.
    """
    text = strip_outer_space(col)
    day, time, hours, minutes = (F.regexp_extract(text, INSTANT_TEXT, i) for i in (1, 2, 4, 5))
    clock = F.when(time == "", F.lit("00:00:00")).when(F.char_length(time) == 5, F.concat(time, F.lit(":00"))).otherwise(time)
    offset = F.when(hours == "", F.lit("Z")).otherwise(F.concat(hours, F.lit(":"), minutes))
    return F.when(text.rlike(INSTANT_TEXT), F.concat(day, F.lit("T"), clock, offset).try_cast("timestamp"))


def normalise_label(col: Column) -> Column:
    """Outer white space removed and lower-cased by Unicode rules; accents and inner spaces kept."""
    return F.lower(strip_outer_space(col))


def iso_text(ts: Column) -> Column:
    """Timestamp to ISO text without zone; the fraction appears only when it is non-zero."""
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    base = F.date_format(ts, ISO_SECONDS_PATTERN)
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(ts.isNotNull(), F.concat(base, fraction))
