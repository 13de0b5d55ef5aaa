"""Text to boolean and text to timestamp, as the launch reports read them."""

from __future__ import annotations

from liftoff.functions import sql_literal

# PostgreSQL boolean input spellings (case-insensitive, after trimming
# whitespace): the words, their unique prefixes, on/off and 1/0.
TRUE_SPELLINGS = ("t", "tr", "tru", "true", "y", "ye", "yes", "on", "1")
FALSE_SPELLINGS = ("f", "fa", "fal", "fals", "false", "n", "no", "of", "off", "0")

# ISO 8601 date, optional time with optional fraction, then an optional zone
# suffix that is ignored: Z, +hh, +hhmm or +hh:mm.
ISO_TIMESTAMP = (
    r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[Tt ]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?))?"
    r"\s*(?:[Zz]|[+-][0-9]{2}(?::?[0-9]{2})?)?\s*$"
)


def _in_list(values) -> str:
    return ", ".join(sql_literal(v) for v in values)


def normalized_word(text: str) -> str:
    """Lower-cased text without surrounding whitespace."""
    return f"lower(regexp_replace({text}, '^\\\\s+|\\\\s+$', ''))"


def to_boolean(text: str) -> str:
    """Boolean of ``text`` by the spellings above; unreadable text gives NULL."""
    return boolean_of_word(normalized_word(text))


def boolean_of_word(word: str) -> str:
    """``to_boolean`` of a word already passed through ``normalized_word``."""
    return (
        f"(CASE WHEN {word} IN ({_in_list(TRUE_SPELLINGS)}) THEN true"
        f" WHEN {word} IN ({_in_list(FALSE_SPELLINGS)}) THEN false END)"
    )


def checked(value: str, text: str, type_name: str) -> str:
    """``value`` (read from ``text``), failing the query when ``text`` is set
    but ``value`` is NULL, i.e. the text was unreadable as ``type_name``."""
    return (
        f"(CASE WHEN {value} IS NOT NULL OR {text} IS NULL THEN {value}"
        f" ELSE raise_error(concat('invalid input syntax for type {type_name}: ', {text})) END)"
    )


def boolean_readable(text: str) -> str:
    """True when ``text`` is NULL or a readable boolean."""
    return f"({text} IS NULL OR {to_boolean(text)} IS NOT NULL)"


def to_boolean_strict(text: str) -> str:
    """Like ``to_boolean`` but unreadable text fails the query."""
    return checked(to_boolean(text), text, "boolean")


def is_true(text: str, strict: bool = False) -> str:
    """True only when ``text`` reads as true; NULL, false and unreadable give false."""
    value = to_boolean_strict(text) if strict else to_boolean(text)
    return f"coalesce({value}, false)"


def to_timestamp_ntz(text: str) -> str:
    """Zoneless timestamp of ISO text, keeping the written local date and time.

    Any zone suffix is ignored, so '2020-12-31T23:30:00-05:00' gives
    2020-12-31 23:30:00.  A date alone means midnight.  Other text, and dates
    that do not exist, give NULL.  No session time zone is involved.
    """
    pattern = sql_literal(ISO_TIMESTAMP)
    date_part = f"regexp_extract({text}, {pattern}, 1)"
    time_part = f"coalesce(nullif(regexp_extract({text}, {pattern}, 2), ''), '00:00:00')"
    return (
        f"(CASE WHEN {text} RLIKE {pattern}"
        f" THEN try_cast(concat({date_part}, ' ', {time_part}) AS TIMESTAMP_NTZ) END)"
    )


def timestamp_readable(text: str) -> str:
    """True when ``text`` is NULL or an ISO timestamp."""
    return f"({text} IS NULL OR {to_timestamp_ntz(text)} IS NOT NULL)"


def to_timestamp_ntz_strict(text: str) -> str:
    """Like ``to_timestamp_ntz`` but unreadable text fails the query."""
    return checked(to_timestamp_ntz(text), text, "timestamp")


def microseconds(ts: str) -> str:
    """Microseconds from 1970 to a zoneless timestamp, as BIGINT, whatever the session time zone."""
    since = f"CAST({ts} - TIMESTAMP_NTZ'1970-01-01 00:00:00' AS INTERVAL SECOND)"
    return f"CAST(CAST({since} AS DECIMAL(20, 6)) * 1000000 AS BIGINT)"


def iso_text(ts: str) -> str:
    """ISO text of a zoneless timestamp: 'T' separator, six fraction digits when
    the fraction is not zero, no zone suffix ('2024-01-01T00:00:00',
    '2024-01-01T00:00:00.250000').  Casting to text involves no time zone."""
    text = f"translate(CAST({ts} AS STRING), ' ', 'T')"
    return (
        f"(CASE WHEN {text} LIKE '%.%'"
        f" THEN concat(substring_index({text}, '.', 1), '.', rpad(substring_index({text}, '.', -1), 6, '0'))"
        f" ELSE {text} END)"
    )
