"""Strict text-to-value parsing as Spark column expressions.

All checks stay JVM-side (``rlike``, ``split``, ``try_cast``), so parsing runs inside
whole-stage code generation and never throws on bad input: an invalid value turns
into ``null`` and the caller decides whether the row is rejected.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns below anchor with ``\z``, the true end of input (``$`` would also
# accept a trailing newline).

# dd/MM/yyyy:HH:mm:ss with two-digit fields and a four-digit year.
LOG_TIME_TEXT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
LOG_TIME_PATTERN = "dd/MM/yyyy:HH:mm:ss"

# Shape of a usable behaviour line: integer fields 0, 1, 2 and 4 (any width), any
# field 3 without commas, then a comma or the end of the line.
BEHAVIOR_LINE_SHAPE = r"^-?[0-9]+,-?[0-9]+,-?[0-9]+,[^,]*,-?[0-9]+(,|\z)"

# Shape of a usable access-log line: at least seven space-separated fields, field 3
# a dd/MM/yyyy:HH:mm:ss time.
ACCESS_LINE_SHAPE = (
    r"^[^ ]* [^ ]* [^ ]* [0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [^ ]* [^ ]* [^ ]*( |\z)"
)

# Largest |epoch seconds| whose microsecond value still fits a signed 64-bit long.
MAX_EPOCH_SECONDS = 9_223_372_036_854


def fields(text: Column, sep: str, limit: int = -1) -> Column:
    """Split ``text`` on the literal ``sep``, keeping empty and trailing fields.

    With ``limit > 0`` the last element holds the unsplit rest of the text.
    """
    return F.split(text, _quote(sep), limit)


def field(parts: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split array, or null when the array is shorter."""
    return F.get(parts, index)


def epoch_seconds_to_ts(seconds: Column) -> Column:
    """Epoch seconds to a timestamp; null when the instant is outside the timestamp range."""
    return F.when(
        seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(seconds)
    )


def parse_log_time(text: Column) -> Column:
    """Parse an access-log time ``dd/MM/yyyy:HH:mm:ss`` as UTC, whatever the session zone.

    The shape is checked first (two-digit fields, four-digit year); the parser then
    rejects dates and times that do not exist (day 32, 29 February 2026, hour 24).
    """
    parsed = F.try_to_timestamp(
        F.concat(text, F.lit(" +0000")), F.lit(LOG_TIME_PATTERN + " Z")
    )
    return F.when(text.rlike(LOG_TIME_TEXT), parsed)


def query_parameter(url: Column, path: str, name: str) -> Column:
    """Value, as written, of the first parameter ``name`` in a URL whose path is exactly ``path``; empty where there is none."""
    query = F.regexp_extract(url, rf"^{re.escape(path)}\?([^#]*)", 1)
    return F.regexp_extract(query, rf"(?:^|&){re.escape(name)}(?:=([^&]*))?(?=&|\z)", 1)


def decoded_parameter(value: Column) -> Column:
    """A URL parameter with ``+`` as a space and percent escapes as UTF-8; unchanged where it holds anything that is neither.

    Decoding puts U+FFFD in place of bytes that are no UTF-8, so more of these than were written give a bad value away.
    """
    decoded = F.try_url_decode(value)
    written = F.regexp_count(value, F.lit("\ufffd|(?i:%EF%BF%BD)"))
    good = ~value.rlike("%(?![0-9A-Fa-f]{2})") & (F.regexp_count(decoded, F.lit("\ufffd")) == written)
    return F.when(good, decoded).otherwise(value)


def search_key(text: Column) -> Column:
    """Text in one form however it was typed: lower case, single spaces, none around it, accents composed (NFC)."""
    plain = F.btrim(F.regexp_replace(F.lower(text), r"[ \t\r\n]+", " "))
    return F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), plain, F.lit(False))


def _quote(sep: str) -> str:
    """Regex-quote a literal separator for ``split``."""
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
