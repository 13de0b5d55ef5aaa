"""Reading top-level fields of JSON launch documents.

Documents are parsed once into Spark's VARIANT type.  A repeated key keeps its
last value (see ``liftoff.session.REQUIRED_SQL_CONF``).  Field helpers keep JSON
null apart from an absent key: ``field`` gives SQL NULL only when the key is
absent and a variant null for JSON null.
"""

from __future__ import annotations

import re
import uuid

from liftoff.functions import sql_literal

_PLAIN_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

# Characters JSON allows around a value.
_JSON_SPACE = "' \\t\\n\\r'"


# What a body cannot hold: it marks the end of the text that is parsed.
_END = uuid.uuid4().hex


def json_path(name: str) -> str:
    """Variant path literal for the top-level key ``name``."""
    if _PLAIN_NAME.match(name):
        return sql_literal(f"$.{name}")
    escaped = name.replace("\\", "\\\\").replace('"', '\\"')
    return sql_literal(f'$["{escaped}"]')


def parse_document(body: str) -> str:
    """The body as a VARIANT when it is one JSON object, else NULL.

    Empty, blank, truncated, single-quoted or non-object text gives NULL, and so
    does anything after the object.  The body is parsed once, as the first of two
    array elements, of which the second is a word that no body knows: with text
    after the object the array is unreadable or its second element another one,
    while a parser given the body alone would accept it.  Only the start of the
    body is looked at before that: a readable value that begins as an object is
    one, and trimming the end of a text walks through all of it.
    """
    start = f"trim(LEADING {_JSON_SPACE} FROM {body})"
    return (
        f"(CASE WHEN {start} LIKE '{{%' THEN transform(array(try_parse_json(concat('[', {body}, ',\"{_END}\"]'))),"
        f" a -> CASE WHEN try_variant_get(a, '$[1]', 'string') = '{_END}'"
        " THEN try_variant_get(a, '$[0]', 'variant') END)[0] END)")


def field(doc: str, name: str) -> str:
    """The value of key ``name`` as a VARIANT; NULL only when the key is absent."""
    return f"try_variant_get({doc}, {json_path(name)}, 'variant')"


def field_json(doc: str, name: str) -> str:
    """The value of key ``name`` as compact JSON text ('null' for JSON null)."""
    return f"to_json({field(doc, name)})"


def field_text(doc: str, name: str) -> str:
    """The value of key ``name`` as text: strings unquoted, JSON null as NULL."""
    return f"try_variant_get({doc}, {json_path(name)}, 'string')"


def json_kind(value: str) -> str:
    """'string', 'number', 'boolean', 'null', 'array' or 'object' of a VARIANT value."""
    first = f"substr(to_json({value}), 1, 1)"
    return (
        f"(CASE WHEN {value} IS NULL THEN NULL"
        f" WHEN {first} = '\"' THEN 'string'"
        f" WHEN {first} = '[' THEN 'array'"
        f" WHEN {first} = '{{' THEN 'object'"
        f" WHEN {first} = 'n' THEN 'null'"
        f" WHEN {first} IN ('t', 'f') THEN 'boolean'"
        f" ELSE 'number' END)"
    )


def is_empty(value: str) -> str:
    """Python falsiness of a VARIANT value; an absent key (NULL) counts as empty.

    Empty: JSON null, false, any numeric zero, "", [] and {}.  The strings "0",
    "false" and " " are not empty.
    """
    text = f"to_json({value})"
    return (
        f"({value} IS NULL OR {text} IN ('null', 'false', '\"\"', '[]', '{{}}')"
        f" OR (substr({text}, 1, 1) RLIKE '[-0-9]'"
        f" AND try_variant_get({value}, '$', 'double') = 0))"
    )


def key_text(doc: str, key: str = "id") -> str:
    """The document key as text: a string exactly, a number as its decimal text.

    Any other JSON type gives NULL.
    """
    value = field(doc, key)
    kind = json_kind(value)
    return (
        f"(CASE WHEN {kind} = 'string' THEN try_variant_get({value}, '$', 'string')"
        f" WHEN {kind} = 'number' THEN to_json({value}) END)"
    )


def array_length(doc: str, name: str = "payloads") -> str:
    """Length of the array under ``name``: 0 when absent, NULL when not an array."""
    value = field(doc, name)
    return (
        f"(CASE WHEN {value} IS NULL THEN 0"
        f" WHEN substr(to_json({value}), 1, 1) = '['"
        f" THEN size(try_variant_get({value}, '$', 'array<variant>')) END)"
    )


def set_keys(doc: str, values: dict[str, str]) -> str:
    """The document as JSON text with the given top-level keys set or replaced.

    ``values`` maps key names to SQL expressions; each value is stored as its
    JSON form (text as a JSON string, numbers as JSON numbers).  All other keys
    and nested values are kept unchanged.
    """
    names = ", ".join(sql_literal(k) for k in values)
    entries = ", ".join(f"{sql_literal(k)}, CAST({v} AS VARIANT)" for k, v in values.items())
    as_map = f"try_variant_get({doc}, '$', 'map<string,variant>')"
    kept = f"map_filter({as_map}, (k, v) -> NOT array_contains(array({names}), k))"
    return f"to_json(map_concat({kept}, map({entries})))"
