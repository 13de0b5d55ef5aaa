"""Sources and sinks: polls, URL fetch, JSON Lines files, JDBC and the report export."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.sql import functions as F

from liftoff.operators.store import LaunchStore
from liftoff.plans.ingest import ingest_documents, ingest_polls
from liftoff.plans.suite import TITLES, export_report_suite
from liftoff.schema import STORED_SCHEMA
from liftoff.session import work_dir
from liftoff.sources.documents import JSON_LINES_ORDER, read_json_lines
from liftoff.sources.http import fetch_urls, land_urls
from liftoff.sources.polls import fetched_documents, poll_documents

RUN_TIME = dt.datetime(2024, 1, 1)
POLL_SCHEMA = ("poll_id bigint, polled_at timestamp_ntz, url string, status_code int,"
               " content_type string, body string, error string, elapsed_ms int")


def test_poll_documents(spark):
    # Made-up poll log rows for the test.
    rows = [
        (1, "2024-01-01 00:00:00", "u", 200, "application/json", '{"id":"a"}', None, 5),
        (2, "2024-01-01 00:01:00", "u", 429, "application/json", '{"error":"slow down"}', None, 5),
        (3, "2024-01-01 00:02:00", "u", None, None, None, "ConnectionError", 5),
        (4, "2024-01-01 00:03:00", "u", 200, "text/plain", '{"id":"b"', None, 5),
        (5, "2024-01-01 00:04:00", "u", 503, "text/html", "<html>down</html>", None, 5),
        (6, "2024-01-01 00:05:00", "u", 200, "text/plain", '{"id":"c"}', None, 5),
    ]
    df = spark.createDataFrame(rows, POLL_SCHEMA.replace("timestamp_ntz", "string")).withColumn(
        "polled_at", F.col("polled_at").cast("timestamp_ntz"))
    got = {r.poll_id: (r.fetched, r.id, r.failure) for r in poll_documents(df).collect()}
    assert got == {1: (True, "a", None), 2: (False, None, "http 429"), 3: (False, None, "no response"),
                   4: (False, None, "bad body"), 5: (False, None, "http 503"), 6: (True, "c", None)}
    assert sorted(r.poll_id for r in fetched_documents(df).collect()) == [1, 6]


def test_fetch_urls_on_executors(spark, tmp_path):
    good = tmp_path / "latest.json"
    good.write_text('{"id":"x1"}')
    urls = [(1, good.as_uri()), (2, (tmp_path / "missing.json").as_uri()), (3, None), (4, "not a url")]
    df = spark.createDataFrame(urls, "poll_id bigint, url string").repartition(2)
    got = {r.poll_id: r for r in fetch_urls(df, timeout_s=2, schemes=("file", "http")).collect()}
    assert got[1].body == '{"id":"x1"}' and got[1].error is None
    assert got[2].body is None and got[2].error
    assert got[3].error == "no url"
    assert got[4].error
    assert all(r.elapsed_ms is not None and r.fetched_at is not None for r in got.values())


def test_fetched_urls_are_landed_once_and_ingested(spark, tmp_path):
    # Made-up documents for the test.
    files = {name: tmp_path / f"{name}.json" for name in ("good", "bad", "gone")}
    files["good"].write_text('{"id":"x1","name":"first"}')
    files["bad"].write_text("<html>down</html>")
    urls = [(files[name].as_uri(),) for name in ("good", "good", "bad", "gone", "good")]
    landed = land_urls(spark.createDataFrame(urls, "url string"), timeout_s=2, schemes=("file",))
    files["good"].write_text('{"id":"x2"}')  # a second request would see this
    assert landed.count() == 3
    store = LaunchStore(spark, work_dir(spark, "fetched"), table_name="t_fetched")
    store.ensure()
    result, failures = ingest_polls(landed, store, order=("polled_at", "url"))
    assert [r["id"] for r in store.table().collect()] == ["x1"]
    assert failures == {"bad body": 1, "no response": 1}
    assert result.lines + sum(failures.values()) == 3


def test_json_lines_files_ingest(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "a.jsonl").write_text('{"id":"k1","name":"one"}\n{"id":"k2"}\nnot json\n')
    (landing / "b.jsonl").write_text('{"id":"k1","name":"again"}\n')
    os.utime(landing / "b.jsonl", (2_000_000_000, 2_000_000_000))
    os.utime(landing / "a.jsonl", (1_900_000_000, 1_900_000_000))
    lines = read_json_lines(spark, str(landing))
    store = LaunchStore(spark, work_dir(spark, "jsonl"), table_name="t_jsonl")
    store.ensure()
    result = ingest_documents(lines, store, order=JSON_LINES_ORDER)
    assert (result.inserted, result.duplicate, result.rejected) == (2, 1, 1)
    names = {r.id: json.loads(r.raw_data).get("name") for r in store.table().collect()}
    assert names == {"k1": "one", "k2": None}


def test_report_export_round_trip(spark):
    docs = [
        ("L1", RUN_TIME, 9000, 0, json.dumps({"id": "L1", "name": "A\tB", "date_utc": "2020-01-01T00:00:00Z",
                                           "success": True, "launchpad": "p"})),
        ("L2", RUN_TIME, None, 45, json.dumps({"id": "L2", "date_utc": "2021-01-01T00:00:00Z", "launchpad": None})),
    ]
    stored = spark.createDataFrame(docs, STORED_SCHEMA)
    out = work_dir(spark, "export")
    result = export_report_suite(stored, out)
    assert list(result.folders) == list(TITLES)
    lines = [(r.report, r.line) for r in result.lines.collect()]
    by_report = {t: [l for rep, l in lines if rep == t] for t in TITLES}
    assert by_report[TITLES[0]] == [
        "launch_year\tsuccessful_launches\ttotal_launches\tsuccess_rate_percentage",
        "2020\t1\t1\t100.00", "2021\t0\t1\t0.00"]
    assert by_report[TITLES[1]][0] == "id\tmission_name\tsimulated_total_payload_mass_kg\tlaunch_rank"
    assert by_report[TITLES[1]][1:] == ["L2\tNone\tNone\t1", "L1\tA\tB\t9000\t2"]
    assert by_report[TITLES[2]][1:] == ["2020\t0.00\t0.00", "2021\t0.75\t0.75"]
    assert by_report[TITLES[3]][1:] == ["p\t1\t9000.00000", "None\t1\tNone"]
    assert [rep for rep, _ in lines] == sorted((rep for rep, _ in lines), key=TITLES.index)


def test_poll_outcomes_per_url(spark):
    from liftoff.sources.polls import poll_outcomes

    # Made-up poll log rows for the test.
    rows = [(i, f"2024-01-0{1 + i % 3} 00:00:00", f"https://example.test/v{i % 2}",
             status, "application/json", body, None if status else "timeout", 10 * i)
            for i, (status, body) in enumerate([
                (200, '{"id":"a"}'), (200, '{"id":"b"}'), (429, "{}"), (None, None),
                (200, "{broken"), (200, '{"id":"c"}'), (503, "<html/>"), (None, None)])]
    df = spark.createDataFrame(rows, POLL_SCHEMA.replace("timestamp_ntz", "string")).withColumn(
        "polled_at", F.col("polled_at").cast("timestamp_ntz"))
    got = {(r.url, r.outcome): (r.polls, r.mean_elapsed_ms, r.max_elapsed_ms)
           for r in poll_outcomes(df).collect()}
    v0, v1 = "https://example.test/v0", "https://example.test/v1"
    assert got == {
        (v0, "fetched"): (1, 0.0, 0), (v0, "http 429"): (1, 20.0, 20), (v0, "bad body"): (1, 40.0, 40),
        (v0, "http 503"): (1, 60.0, 60),
        (v1, "fetched"): (2, 30.0, 50), (v1, "no response"): (2, 50.0, 70),
    }


def test_json_lines_order_follows_position_across_splits(spark, tmp_path):
    from pyspark.sql import Window

    landing = tmp_path / "big"
    landing.mkdir()
    (landing / "one.jsonl").write_text("".join(json.dumps({"id": f"k{i:05d}"}) + "\n" for i in range(20000)))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = read_json_lines(spark, str(landing))
        assert lines.rdd.getNumPartitions() > 3
        ranked = lines.select(
            "body", F.row_number().over(Window.orderBy(*JSON_LINES_ORDER)).alias("pos"))
        got = [r.body for r in ranked.orderBy("pos").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == [json.dumps({"id": f"k{i:05d}"}) for i in range(20000)]


def test_one_document_per_file(spark, tmp_path):
    from liftoff.sources.documents import WHOLE_FILE_ORDER, read_json_files

    landing = tmp_path / "fetches"
    landing.mkdir()
    (landing / "f1.json").write_text('{\n  "id": "k1",\n  "name": "first"\n}\n')
    (landing / "f2.json").write_text('{"id": "k1", "name": "second"}')
    (landing / "f3.json").write_text("<html>rate limited</html>")
    for i, name in enumerate(["f1.json", "f2.json", "f3.json"]):
        os.utime(landing / name, (1_900_000_000 + i, 1_900_000_000 + i))
    docs = read_json_files(spark, str(landing))
    assert docs.count() == 3
    store = LaunchStore(spark, work_dir(spark, "whole"), table_name="t_whole")
    store.ensure()
    result = ingest_documents(docs, store, order=WHOLE_FILE_ORDER)
    assert (result.inserted, result.duplicate, result.rejected) == (1, 1, 1)
    assert json.loads(store.table().first().raw_data)["name"] == "first"


def test_large_reports_are_written_in_parts_and_read_in_order(spark, tmp_path):
    stored = spark.range(300).selectExpr(
        "CAST(id AS STRING) AS id", "TIMESTAMP_NTZ'2024-01-01' AS fetched_at_timestamp",
        "CAST(1 AS INT) AS simulated_total_payload_mass_kg", "CAST(1 AS INT) AS simulated_delay_minutes",
        """concat('{"id":"', id, '","launchpad":"', lpad(id, 4, '0'), '"}') AS raw_data""")
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result = export_report_suite(stored, str(tmp_path / "reports"))
        lines = [r.line for r in result.lines.collect() if r.report == TITLES[3]]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    assert len(list((tmp_path / "reports" / "03_launch_site_utilization").glob("part-*"))) > 1
    assert [line.split("\t")[0] for line in lines[1:]] == [f"{i:04d}" for i in range(300)]
