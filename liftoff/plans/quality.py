"""Field quality of stored launch documents.

The strict reports fail on the first stored date or outcome they cannot read.
This check counts, per report field, how many stored documents hold the field
readably, as JSON null, not at all, or unreadably, so bad values are found
before a report stops on them.  Everything is counted in one pass: one global
aggregation (partial counts per task, then a single small merge) whose one
row is unpivoted into a row per field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftoff.functions import expr, ident
from liftoff.functions.casts import boolean_of_word, normalized_word, to_timestamp_ntz
from liftoff.functions.jsonfields import array_length, field, field_text, json_kind, parse_document
from liftoff.schema import RAW

QUALITY_COLUMNS = ("field", "documents", "readable", "null_value", "absent", "unreadable")


def _readable(name: str) -> str:
    """SQL condition over the parsed document ``_doc`` for a readable, non-null value."""
    text = field_text("_doc", name)
    if name == "date_utc":
        return f"{to_timestamp_ntz(text)} IS NOT NULL"
    if name == "success":
        return f"{boolean_of_word(normalized_word(text))} IS NOT NULL"
    if name == "payloads":
        return f"{array_length('_doc', name)} IS NOT NULL"
    # Text fields (name, launchpad) read any value; the site groups by its JSON.
    return "true"


# Report fields checked, in output order: mission name, launch date, outcome,
# launch site and payload list.
QUALITY_FIELDS = ("name", "date_utc", "success", "launchpad", "payloads")


def field_quality(stored: DataFrame, raw: str = RAW) -> DataFrame:
    """Per report field: documents, readable, null_value, absent, unreadable.

    ``absent`` counts documents without the key, including stored text that is
    not a JSON object; ``null_value`` counts JSON null; ``unreadable`` counts
    values present but not readable as the field's type (a date that is not
    ISO 8601, an outcome that is not a boolean word, payloads that are not an
    array).  The four counts add up to ``documents``.
    """
    parsed = stored.select(expr(parse_document(ident(raw))).alias("_doc"))
    kinds = parsed.select(
        *[expr(json_kind(field("_doc", name))).alias(f"_{name}_kind") for name in QUALITY_FIELDS],
        *[expr(_readable(name)).alias(f"_{name}_ok") for name in QUALITY_FIELDS],
    )
    counts = [F.count(F.lit(1)).alias("documents")]
    for name in QUALITY_FIELDS:
        kind, ok = f"_{name}_kind", f"_{name}_ok"
        counts += [
            F.count_if(expr(f"{kind} IS NOT NULL AND {kind} <> 'null' AND {ok}")).alias(f"{name}__readable"),
            F.count_if(expr(f"{kind} = 'null'")).alias(f"{name}__null_value"),
            F.count_if(expr(f"{kind} IS NULL")).alias(f"{name}__absent"),
            F.count_if(expr(f"{kind} IS NOT NULL AND {kind} <> 'null' AND NOT {ok}")).alias(f"{name}__unreadable"),
        ]
    totals = kinds.agg(*counts)
    rows = ", ".join(
        f"'{name}', documents, `{name}__readable`, `{name}__null_value`,"
        f" `{name}__absent`, `{name}__unreadable`"
        for name in QUALITY_FIELDS)
    return totals.select(expr(
        f"stack({len(QUALITY_FIELDS)}, {rows}) AS ({', '.join(QUALITY_COLUMNS)})"))
