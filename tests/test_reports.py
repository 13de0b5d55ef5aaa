"""The summary and the four reports on seven hand-written launches."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from liftoff.operators.store import LaunchStore
from liftoff.plans import reports
from liftoff.plans.fields import launch_fields
from liftoff.schema import STORED_SCHEMA

ABSENT = object()

# id, name, date_utc, success, launchpad, mass, delay
GOLDEN = [
    ("L01", "Alpha", "2020-01-07T02:19:00.000Z", True, "pad-a", 9000, 0),
    ("L02", "Bravo", "2020-06-13T09:21:00.000Z", False, "pad-a", 9000, 45),
    ("L03", "Charlie", "2020-12-31T23:30:00-05:00", True, "pad-b", 6000, 120),
    ("L04", "Delta", "2021-01-01T00:00:00.000Z", None, "pad-a", 5000, 7),
    ("L05", "Echo", "2021-05-04T19:01:00.000Z", "on", "pad-b", 4001, 8),
    ("L06", ABSENT, "2022-10-05T16:00:00.000Z", ABSENT, None, 4001, 1),
    ("L07", "Golf", ABSENT, True, ABSENT, 0, 100),
]
WITH_NULL_MEASURES = GOLDEN + [("L08", "Hotel", "2023-03-01T00:00:00.000Z", False, "pad-c", None, None)]


def stored_frame(spark, launches):
    rows = []
    for key, name, date, success, site, mass, delay in launches:
        doc = {"id": key}
        for field, value in (("name", name), ("date_utc", date), ("success", success),
                             ("launchpad", site)):
            if value is not ABSENT:
                doc[field] = value
        rows.append((key, dt.datetime(2024, 1, 1), mass, delay, json.dumps(doc)))
    return spark.createDataFrame(rows, STORED_SCHEMA)


def values(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def golden(spark):
    return launch_fields(stored_frame(spark, GOLDEN))


def test_launch_aggregates(golden):
    assert values(reports.launch_aggregates(golden)) == [(7, 4, 5286.0, 281 / 7)]


def test_launch_performance_by_year(golden):
    assert values(reports.launch_performance_by_year(golden)) == [
        (2020, 2, 3, 66.67), (2021, 1, 2, 50.0), (2022, 0, 1, 0.0), (None, 1, 1, 100.0)]


def test_top_payload_masses_keeps_ties(spark):
    stored = stored_frame(spark, GOLDEN)
    assert values(reports.top_payload_masses_stored(stored)) == [
        ("L01", "Alpha", 9000, 1), ("L02", "Bravo", 9000, 1), ("L03", "Charlie", 6000, 3),
        ("L04", "Delta", 5000, 4), ("L05", "Echo", 4001, 5), ("L06", None, 4001, 5)]


def test_launch_delay_by_year(golden):
    assert values(reports.launch_delay_by_year(golden)) == [
        (2020, 0.92, 2.0), (2021, 0.13, 0.13), (2022, 0.02, 0.02), (None, 1.67, 1.67)]


def test_launch_site_utilization_groups_by_json_value(golden):
    assert values(reports.launch_site_utilization(golden)) == [
        ("pad-a", 3, 7666.66667), ("pad-b", 2, 5000.5), (None, 1, 4001.0), (None, 1, 0.0)]


def test_empty_table(spark):
    fields = launch_fields(stored_frame(spark, []))
    assert values(reports.launch_aggregates(fields)) == [(0, 0, None, None)]
    assert reports.launch_performance_by_year(fields).count() == 0
    assert reports.launch_delay_by_year(fields).count() == 0
    assert reports.launch_site_utilization(fields).count() == 0
    assert reports.top_payload_masses_stored(stored_frame(spark, [])).count() == 0


def test_null_measures(spark):
    stored = stored_frame(spark, WITH_NULL_MEASURES)
    fields = launch_fields(stored)
    assert values(reports.launch_aggregates(fields)) == [(8, 4, 5286.0, 281 / 7)]
    assert values(reports.top_payload_masses_stored(stored)) == [
        ("L08", "Hotel", None, 1), ("L01", "Alpha", 9000, 2), ("L02", "Bravo", 9000, 2),
        ("L03", "Charlie", 6000, 4), ("L04", "Delta", 5000, 5)]
    assert (2023, 0, 1, 0.0) in values(reports.launch_performance_by_year(fields))
    assert (2023, None, None) in values(reports.launch_delay_by_year(fields))
    assert ("pad-c", 1, None) in values(reports.launch_site_utilization(fields))


def test_strict_reports_fail_on_unreadable_values(spark):
    bad_date = stored_frame(spark, [("X", "x", "nope", True, "p", 1, 1)])
    with pytest.raises(Exception, match="timestamp"):
        reports.launch_performance_by_year(launch_fields(bad_date)).collect()
    bad_flag = stored_frame(spark, [("X", "x", "2020-01-01", "maybe", "p", 1, 1)])
    with pytest.raises(Exception, match="boolean"):
        reports.launch_aggregates(launch_fields(bad_flag)).collect()
    # Tolerant reading counts them as unknown instead.
    tolerant = launch_fields(bad_flag, strict=False)
    assert values(reports.launch_aggregates(tolerant)) == [(1, 0, 1.0, 1.0)]


def test_totals_add_up(golden):
    total = reports.launch_aggregates(golden).first()["total_launches"]
    by_year = reports.launch_performance_by_year(golden).groupBy().sum("total_launches").first()[0]
    by_site = reports.launch_site_utilization(golden).groupBy().sum("total_launches").first()[0]
    assert total == by_year == by_site


def test_summary_view_sees_later_appends(spark, store_root):
    store = LaunchStore(spark, store_root, table_name="golden_view_test", view_name="golden_view")
    store.ensure()
    view = store.replace_summary_view()
    assert values(view) == [(0, 0, None, None)]
    store.append(stored_frame(spark, GOLDEN))
    assert values(store.summary()) == [(7, 4, 5286.0, 281 / 7)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(golden, spark):
    for df in (reports.launch_performance_by_year(golden), reports.launch_delay_by_year(golden),
               reports.launch_site_utilization(golden), reports.launch_aggregates(golden),
               reports.top_payload_masses_stored(stored_frame(spark, GOLDEN))):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_never_sorts_all_rows_in_one_task(spark):
    plan = _plan(reports.top_payload_masses_stored(stored_frame(spark, GOLDEN)))
    # The k leading values come from a per-partition top-k; no window runs over all rows.
    assert "TakeOrderedAndProject" in plan
    # That top-k lies below every window of the plan, which prints the last step first.
    assert plan.count("Window [") == 1 and plan.index("Window [") < plan.index("TakeOrderedAndProject")
