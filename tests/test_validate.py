"""Routing of edge documents: which lines are stored, and the reason for the rest."""

from __future__ import annotations

import pytest

from liftoff.operators.validate import (
    BAD_KEY,
    BAD_PAYLOADS,
    MISSING_PREFIX,
    NOT_OBJECT,
    classify_documents,
    rejected_documents,
    required_field_check,
    valid_documents,
)

MISSING_ID = MISSING_PREFIX + "id"

# (body, expected key when stored, expected reject reason)
EDGE_DOCUMENTS = [
    ('{"id":"a"}', "a", None),
    ('{"id":"a","payloads":[]}', "a", None),
    ('{"id":"a","payloads":["x","y"]}', "a", None),
    ('{"id":"0"}', "0", None),
    ('{"id":"false"}', "false", None),
    ('{"id":" "}', " ", None),
    ('{"id":"  Ab "}', "  Ab ", None),
    ('{"id":7}', "7", None),
    ('{"id":"a","id":"b"}', "b", None),
    ('{"id":"a","simulated_delay_minutes":999}', "a", None),
    ("{}", None, MISSING_ID),
    ('{"id":null}', None, MISSING_ID),
    ('{"id":""}', None, MISSING_ID),
    ('{"id":0}', None, MISSING_ID),
    ('{"id":0.0}', None, MISSING_ID),
    ('{"id":false}', None, MISSING_ID),
    ('{"id":[]}', None, MISSING_ID),
    ('{"id":{}}', None, MISSING_ID),
    ('{"id":"a","payloads":null}', None, BAD_PAYLOADS),
    ('{"id":"a","payloads":"xy"}', None, BAD_PAYLOADS),
    ('{"id":"a","payloads":{"p":1}}', None, BAD_PAYLOADS),
    ('{"id":["a"]}', None, BAD_KEY),
    ('{"id":{"k":1}}', None, BAD_KEY),
    ('{"id":true}', None, BAD_KEY),
    ("{bad", None, NOT_OBJECT),
    ("{'id':'a'}", None, NOT_OBJECT),
    ("[1]", None, NOT_OBJECT),
    ("null", None, NOT_OBJECT),
    ("", None, NOT_OBJECT),
    ("   ", None, NOT_OBJECT),
    ("<html><body>502</body></html>", None, NOT_OBJECT),
    ('{"id":"a","date_utc":"nope"}', "a", None),
    ('{"id":"a","success":"maybe"}', "a", None),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [(i, body) for i, (body, _, _) in enumerate(EDGE_DOCUMENTS)]
    df = spark.createDataFrame(rows, "doc_seq bigint, body string")
    return classify_documents(df)


def test_edge_documents_are_routed(classified):
    got = {r.doc_seq: (r.id, r.reject_reason)
           for r in classified.select("doc_seq", "id", "reject_reason").collect()}
    for i, (body, key, reason) in enumerate(EDGE_DOCUMENTS):
        assert got[i] == (key, reason), body


def test_valid_and_rejected_split_every_line(classified):
    valid = {r.doc_seq for r in valid_documents(classified).collect()}
    rejected = {r.doc_seq for r in rejected_documents(classified).collect()}
    assert valid.isdisjoint(rejected)
    assert valid | rejected == set(range(len(EDGE_DOCUMENTS)))


def test_first_missing_required_field_is_named(spark):
    df = spark.createDataFrame(
        [(1, '{"id":"a"}'), (2, '{"id":"a","name":"n"}'), (3, '{"id":"a","name":"n","date_utc":"x"}'),
         (4, '{"name":"n"}'), (5, "[1]")],
        "doc_seq bigint, body string")
    got = {r.doc_seq: r.reject_reason
           for r in required_field_check(df, ("id", "name", "date_utc")).collect()}
    assert got == {1: MISSING_PREFIX + "name", 2: MISSING_PREFIX + "date_utc", 3: None,
                   4: MISSING_PREFIX + "id"}


def test_false_counts_as_empty_for_a_required_field(spark):
    df = spark.createDataFrame([(1, '{"id":"a","success":false}')], "doc_seq bigint, body string")
    got = classify_documents(df, required=("id", "success")).first()
    assert got.reject_reason == MISSING_PREFIX + "success"


def test_rejection_summary_counts_each_reason(spark):
    import collections
    import datetime as dt

    rows = [(i, dt.datetime(2024, 1, 1 + i % 5), f"landing/f{i % 3}.jsonl", body)
            for i, (body, _, _) in enumerate(EDGE_DOCUMENTS)]
    df = spark.createDataFrame(rows, "doc_seq bigint, landed_at timestamp_ntz, source_file string, body string")
    from liftoff.operators.validate import rejection_summary

    got = {r.reject_reason: (r.lines, r.source_files, r.first_landed_at, r.last_landed_at)
           for r in rejection_summary(classify_documents(df)).collect()}
    by_reason = collections.defaultdict(list)
    for i, (_, _, reason) in enumerate(EDGE_DOCUMENTS):
        if reason is not None:
            by_reason[reason].append(rows[i])
    want = {reason: (len(rs), len({r[2] for r in rs}), min(r[1] for r in rs), max(r[1] for r in rs))
            for reason, rs in by_reason.items()}
    assert got == want


def test_filtering_on_the_verdict_parses_each_body_once(classified):
    plan = valid_documents(classified)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1
