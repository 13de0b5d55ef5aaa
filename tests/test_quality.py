"""Field quality counts of stored documents, checked against hand-labelled rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from liftoff.plans import reports
from liftoff.plans.fields import launch_fields
from liftoff.plans.quality import QUALITY_COLUMNS, QUALITY_FIELDS, field_quality
from liftoff.schema import STORED_SCHEMA

# Made-up stored documents, each with the category every field falls in:
# R readable, N JSON null, A absent, U present but unreadable.
LABELLED = [
    ('{"id": "a", "name": "Alpha", "date_utc": "2020-01-07T02:19:00.000Z", "success": true,'
     ' "launchpad": "pad-a", "payloads": ["p1", "p2"]}', "RRRRR"),
    ('{"id": "b", "name": null, "date_utc": null, "success": null, "launchpad": null,'
     ' "payloads": null}', "NNNNN"),
    ('{"id": "c"}', "AAAAA"),
    ('{"id": "d", "name": 7, "date_utc": "nope", "success": "maybe", "launchpad": {"x": 1},'
     ' "payloads": "p1"}', "RUURU"),
    ('{"id": "e", "name": "Echo", "date_utc": "2021-02-30", "success": " YES ",'
     ' "launchpad": 3, "payloads": {}}', "RURRU"),
    ('{"id": "f", "name": "", "date_utc": 20200101, "success": 0, "launchpad": "",'
     ' "payloads": []}', "RURRR"),
    ('{"id": "g", "date_utc": "2020-05-01", "success": "off", "success": "on"}', "ARRAA"),
    # Not a JSON object: every field counts as absent.
    ("not json at all", "AAAAA"),
    ("[1, 2, 3]", "AAAAA"),
    (None, "AAAAA"),
]
CATEGORY = {"R": "readable", "N": "null_value", "A": "absent", "U": "unreadable"}


def stored_rows(spark, bodies):
    rows = [(f"k{i}", dt.datetime(2024, 1, 1), 1, 1, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, STORED_SCHEMA)


def expected_counts(labelled):
    counts = {name: Counter() for name in QUALITY_FIELDS}
    for _, labels in labelled:
        for name, label in zip(QUALITY_FIELDS, labels):
            counts[name][CATEGORY[label]] += 1
    return [
        (name, len(labelled), counts[name]["readable"], counts[name]["null_value"],
         counts[name]["absent"], counts[name]["unreadable"])
        for name in QUALITY_FIELDS
    ]


def test_field_quality_matches_labels(spark):
    result = field_quality(stored_rows(spark, [body for body, _ in LABELLED]))
    assert tuple(result.columns) == QUALITY_COLUMNS
    assert [tuple(r) for r in result.collect()] == expected_counts(LABELLED)


def test_empty_table_gives_zero_counts(spark):
    result = field_quality(stored_rows(spark, []))
    assert [tuple(r) for r in result.collect()] == [(n, 0, 0, 0, 0, 0) for n in QUALITY_FIELDS]


@pytest.mark.parametrize("labelled", [
    [LABELLED[0], LABELLED[3]],
    [LABELLED[0], LABELLED[1], LABELLED[2]],
])
def test_unreadable_counts_predict_strict_report_failure(spark, labelled):
    stored = stored_rows(spark, [body for body, _ in labelled])
    quality = {r["field"]: r for r in field_quality(stored).collect()}
    blocking = quality["date_utc"]["unreadable"] + quality["success"]["unreadable"]
    run = reports.launch_performance_by_year(launch_fields(stored)).collect
    if blocking:
        with pytest.raises(Exception, match="invalid input syntax"):
            run()
    else:
        run()


def test_counts_add_up_on_odd_tables(spark, odd_tables):
    stored = spark.read.parquet(f"{odd_tables}/stored_launches.parquet")
    total = stored.count()
    for row in field_quality(stored).collect():
        assert row["documents"] == total
        assert row["readable"] + row["null_value"] + row["absent"] + row["unreadable"] == total
