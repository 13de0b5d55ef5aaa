"""Column rules: boolean and timestamp text, JSON fields, exact rounding, draws."""

from __future__ import annotations

import datetime as dt
import hashlib
import re

import pytest

from liftoff.functions import expr
from liftoff.functions.casts import (
    boolean_readable,
    iso_text,
    is_true,
    to_boolean,
    to_boolean_strict,
    to_timestamp_ntz,
)
from liftoff.functions.draws import delay_2dp, mass_2dp, to_int_half_up, uniform_draw
from liftoff.functions.jsonfields import (
    array_length,
    field_json,
    field_text,
    is_empty,
    key_text,
    parse_document,
    set_keys,
)


def _eval(spark, values, sql_of, dtype="string"):
    """Evaluate ``sql_of('x')`` over one row per value, in input order."""
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, f"i int, x {dtype}")
    out = df.select("i", expr(sql_of("x")).alias("y")).orderBy("i").collect()
    return [r["y"] for r in out]


# -- text to boolean --------------------------------------------------------------

def test_boolean_spellings(spark):
    values = ["true", " TRUE ", "t", "tr", "yes", "y", "on", "1",
              "false", "False", "f", "fal", "no", "n", "off", "of", "0",
              "o", "maybe", "", "2", None]
    expected = [True] * 8 + [False] * 9 + [None] * 5
    assert _eval(spark, values, to_boolean) == expected


def test_boolean_readable_and_is_true(spark):
    values = ["on", "off", "maybe", None]
    assert _eval(spark, values, boolean_readable) == [True, True, False, True]
    assert _eval(spark, values, is_true) == [True, False, False, False]


def test_strict_boolean_fails_on_unreadable_text(spark):
    with pytest.raises(Exception, match="invalid input syntax for type boolean"):
        _eval(spark, ["yes", "maybe"], to_boolean_strict)


# -- text to timestamp -------------------------------------------------------------

def test_timestamp_ignores_zone_suffix(spark):
    values = [
        "2020-12-31T23:30:00-05:00",
        "2020-01-07T02:19:00.000Z",
        "2021-03-04 05:06:07",
        "2022-10-05T16:00:00+0530",
        "2023-01-02",
        "2024-02-29T00:00:00Z",
    ]
    got = _eval(spark, values, to_timestamp_ntz)
    assert got == [
        dt.datetime(2020, 12, 31, 23, 30),
        dt.datetime(2020, 1, 7, 2, 19),
        dt.datetime(2021, 3, 4, 5, 6, 7),
        dt.datetime(2022, 10, 5, 16, 0),
        dt.datetime(2023, 1, 2),
        dt.datetime(2024, 2, 29),
    ]


def test_timestamp_rejects_non_iso_text(spark):
    values = ["TBD", "nope", "2021-13-45T00:00:00Z", "03/05/2022", "2023-02-29", "2021", None]
    assert _eval(spark, values, to_timestamp_ntz) == [None] * len(values)


def test_iso_text_of_timestamp(spark):
    df = spark.sql(
        "SELECT CAST('2024-01-01 00:00:00' AS TIMESTAMP_NTZ) AS a,"
        " CAST('2024-01-01 00:00:00.25' AS TIMESTAMP_NTZ) AS b")
    row = df.select(expr(iso_text("a")).alias("a"), expr(iso_text("b")).alias("b")).first()
    assert row["a"] == dt.datetime(2024, 1, 1).isoformat()
    assert row["b"] == dt.datetime(2024, 1, 1, 0, 0, 0, 250000).isoformat()


# -- JSON fields -------------------------------------------------------------------

def test_parse_document_accepts_objects_only(spark):
    bodies = ['{"id":"a"}', '  {"id":"a"}\n', "", "   ", '{"id":', "<html></html>",
              "[1]", "null", "{'id':'a'}", '{"id":"a"} trailing',
              '{"id":"a"},0]}', '{"id":"a"},0] {"id":"b"}', None]
    got = _eval(spark, bodies, lambda b: f"{parse_document(b)} IS NOT NULL")
    assert got == [True, True] + [False] * 11


def test_parse_document_reads_through_space_around_the_object(spark):
    bodies = [' \t\r\n{"id":"a"} \n\t ', '{"id":"a"}}', '{"id":"a"},', '{"id":"a"', '{"id":"a"}\u00a0', '\u00a0{"id":"a"}',
              '{"id":"a"} {}', ' "{}"', "{", None]
    assert _eval(spark, bodies, lambda b: f"{parse_document(b)} IS NOT NULL") == [True] + [False] * 9


def test_parse_document_trims_a_body_at_its_start_only(spark):
    parsed = spark.createDataFrame([("{}",)], "x string").select(expr(parse_document("x")).alias("y"))
    plan = parsed._jdf.queryExecution().analyzed().toString()
    assert re.findall(r"\w*trim\(", plan) == ["ltrim("]


def test_repeated_key_keeps_last_value(spark):
    got = _eval(spark, ['{"id":"a","id":"b"}'], lambda b: key_text(parse_document(b)))
    assert got == ["b"]


def test_field_json_keeps_null_apart_from_absent(spark):
    bodies = ['{"launchpad":"pad-a"}', '{"launchpad":null}', "{}", '{"launchpad":{"id":"x"}}']
    as_json = _eval(spark, bodies, lambda b: field_json(parse_document(b), "launchpad"))
    as_text = _eval(spark, bodies, lambda b: field_text(parse_document(b), "launchpad"))
    assert as_json == ['"pad-a"', "null", None, '{"id":"x"}']
    assert as_text[:3] == ["pad-a", None, None]
    assert as_text[3] is not None and '"x"' in as_text[3]


def test_is_empty_follows_python_truthiness(spark):
    empty = ['{"v":null}', '{"v":false}', '{"v":0}', '{"v":0.0}', '{"v":-0.0}', '{"v":""}',
             '{"v":[]}', '{"v":{}}', "{}"]
    kept = ['{"v":"0"}', '{"v":"false"}', '{"v":" "}', '{"v":1}', '{"v":true}', '{"v":[0]}',
            '{"v":{"a":null}}', '{"v":-1e-9}']
    got = _eval(spark, empty + kept, lambda b: is_empty(f"try_variant_get({parse_document(b)}, '$.v', 'variant')"))
    assert got == [True] * len(empty) + [False] * len(kept)


def test_key_text(spark):
    bodies = ['{"id":"  AbC "}', '{"id":7}', '{"id":1.5}', '{"id":["x"]}', '{"id":{}}',
              '{"id":true}', "{}"]
    got = _eval(spark, bodies, lambda b: key_text(parse_document(b)))
    assert got == ["  AbC ", "7", "1.5", None, None, None, None]


def test_array_length(spark):
    bodies = ["{}", '{"payloads":[]}', '{"payloads":["a","b"]}', '{"payloads":null}',
              '{"payloads":"xy"}', '{"payloads":{"a":1}}']
    got = _eval(spark, bodies, lambda b: array_length(parse_document(b)))
    assert got == [0, 0, 2, None, None, None]


def test_set_keys_adds_and_replaces_top_level_keys(spark):
    import json

    body = '{"id":"a","simulated_delay_minutes":999,"extra":{"z":[1,null]},"name":"x"}'
    got = _eval(spark, [body], lambda b: set_keys(
        parse_document(b), {"simulated_delay_minutes": "10.5D", "fetched_at_timestamp": "'t0'"}))
    doc = json.loads(got[0])
    assert doc == {"id": "a", "simulated_delay_minutes": 10.5, "extra": {"z": [1, None]},
                   "name": "x", "fetched_at_timestamp": "t0"}


# -- exact rounding ----------------------------------------------------------------


# -- repeatable draws and measure rounding ------------------------------------------

def _python_draw(key: str, salt: str, seed: int = 42) -> float:
    digest = hashlib.md5(f"{seed}:{salt}:{key}".encode()).hexdigest()
    return int(digest[:8], 16) / 2 ** 32


def test_uniform_draw_is_md5_prefix(spark):
    keys = ["5eb87d46ffd86e000604b388", "L01", "", "ключ"]
    got = _eval(spark, keys, lambda k: uniform_draw(k, "mass"))
    assert got == [_python_draw(k, "mass") for k in keys]
    assert all(0.0 <= u < 1.0 for u in got)


def test_draws_do_not_depend_on_partitioning(spark):
    keys = [f"k{i}" for i in range(500)]
    df = spark.createDataFrame([(k,) for k in keys], "id string")
    one = {r.id: r.u for r in df.coalesce(1).select("id", expr(uniform_draw("id", "delay")).alias("u")).collect()}
    many = {r.id: r.u for r in df.repartition(7).select("id", expr(uniform_draw("id", "delay")).alias("u")).collect()}
    assert one == many


def test_measures_round_twice(spark):
    row = spark.sql(
        f"SELECT {to_int_half_up('bround(10.496D, 2)')} AS a, bround(10.496D, 2) AS a2,"
        f" {to_int_half_up('2.5D')} AS b, {to_int_half_up('3.5D')} AS c").first()
    assert (row["a"], row["a2"], row["b"], row["c"]) == (11, 10.5, 3, 4)


def test_mass_and_delay_ranges(spark):
    keys = [f"id{i}" for i in range(300)]
    df = spark.createDataFrame([(k, i % 4) for i, k in enumerate(keys)], "id string, n int")
    rows = df.select("n", expr(mass_2dp("n", "id")).alias("m"), expr(delay_2dp("id")).alias("d")).collect()
    for r in rows:
        assert 2000 * r["n"] <= r["m"] <= 6000 * r["n"]
        assert 0 <= r["d"] <= 120
        assert round(r["m"], 2) == r["m"] and round(r["d"], 2) == r["d"]


def test_text_after_an_object_makes_a_body_unreadable(spark):
    from liftoff.functions.jsonfields import field_text, parse_document

    bodies = ['{"id":"a"}', ' {"id":"a"}\n', '{"id":"a"}{"id":"b"}', '{"id":"a"} x}', '{"id":"a"},{"id":"b"}',
              '{"id":"a"}] {}', "[1]"]
    rows = spark.createDataFrame(list(enumerate(bodies)), "n int, body string").selectExpr(
        "n", f"{field_text(parse_document('body'), 'id')} AS id").collect()
    assert [r.id for r in sorted(rows)] == ["a", "a", None, None, None, None, None]
