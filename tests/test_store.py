"""The stored table as files: merging them, switching safely, stopped runs and keys in buckets.

All launches are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from liftoff.operators.dedup import first_arrival_per_key, new_keys
from liftoff.operators.store import LaunchStore
from liftoff.plans import ingest
from liftoff.plans.ingest import fetch_and_ingest, ingest_documents
from liftoff.schema import STORED_DDL


def _lines(spark, keys, start=0):
    return spark.createDataFrame(
        [(start + i, json.dumps({"id": key, "name": f"{key}@{start + i}"})) for i, key in enumerate(keys)],
        "doc_seq long, body string")


def _rows(store):
    return sorted(map(tuple, store.table().collect()))


@pytest.fixture(params=[None, 3])
def store(spark, store_root, request):
    store = LaunchStore(spark, store_root, table_name="files_" + store_root[-12:], buckets=request.param)
    store.ensure()
    for run in range(2):
        ingest_documents(_lines(spark, [f"k{i}" for i in range(5 * run, 5 * run + 7)], 100 * run).repartition(3), store)
    return store


def test_compaction_keeps_rows_view_and_later_runs(spark, store):
    view, before = store.replace_summary_view(), _rows(store)
    assert len(before) == 12
    files, fewer = store.compact()
    assert fewer < files and len(store.table().inputFiles()) == fewer == (store.buckets or 1)
    assert _rows(store) == before and store.table().columns == [c.split()[0] for c in STORED_DDL.split(", ")]
    assert store.summary().first().total_launches == 12 and view.columns == store.summary().columns
    assert store.compact() == (fewer, fewer)
    again = ingest_documents(_lines(spark, ["k1", "new"], 900), store)
    assert (again.inserted, again.duplicate) == (1, 1) and store.table().count() == 13


def test_a_failed_rewrite_leaves_the_table_as_it_was(spark, store):
    before = _rows(store)
    broken = store.table().withColumn("raw_data", F.expr(
        "CASE WHEN id = 'k9' THEN CAST(raise_error('no space left') AS STRING) ELSE raw_data END"))
    with pytest.raises(Exception, match="no space left"):
        store.replace_rows(broken)
    assert _rows(store) == before


def test_a_session_that_does_not_know_the_table_finds_its_files(spark, store):
    store.compact()
    before = _rows(store)
    spark.sql(f"DROP TABLE {store.table_name}")
    seed = spark.createDataFrame([("other", None, None, None, None)], STORED_DDL)
    assert not LaunchStore(spark, store.root, store.table_name, buckets=store.buckets).ensure(seed)
    assert _rows(store) == before


def test_rows_without_a_key_are_refused(spark, store):
    before = _rows(store)
    with pytest.raises(Exception, match="without a key"):
        store.append(spark.createDataFrame([(None, None, 1, 1, "{}")], STORED_DDL.replace(" NOT NULL", "")))
    assert _rows(store) == before


def test_keys_in_buckets_are_not_moved(spark, store_root):
    store = LaunchStore(spark, store_root, table_name="buckets_" + store_root[-12:], buckets=8)
    store.ensure()
    ingest_documents(_lines(spark, [f"k{i}" for i in range(50)]), store)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        batch = spark.range(100).selectExpr("id AS doc_seq", "concat('k', id) AS id")
        fresh = new_keys(first_arrival_per_key(batch), store.keys())
        assert fresh.count() == 50
        fresh.collect()
        plan = fresh._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # From the scan of the stored keys up to the first join there is no exchange.
    below_join = plan.partition("Scan parquet")[0].rpartition("Join")[2]
    assert "Filter" in below_join and "Exchange" not in below_join


@pytest.mark.parametrize("stop_after_append", [True, False])
def test_a_stopped_run_done_again_counts_its_own_rows(spark, store_root, monkeypatch, stop_after_append):
    store = LaunchStore(spark, store_root, table_name="stopped_" + store_root[-12:])
    store.ensure()
    ingest_documents(_lines(spark, ["old"]), store)
    lines, append = _lines(spark, ["old", "a", "b", "a"], 10), LaunchStore.append

    def stopped(self, rows):
        if stop_after_append:
            append(self, rows)
        raise KeyboardInterrupt

    monkeypatch.setattr(LaunchStore, "append", stopped)
    with pytest.raises(KeyboardInterrupt):
        ingest_documents(lines, store, run_id="r1")
    monkeypatch.setattr(LaunchStore, "append", append)
    assert store.table().count() == (3 if stop_after_append else 1)
    again = ingest_documents(lines, store, run_id="r1")
    assert (again.inserted, again.duplicate, again.rejected) == (2, 2, 0)
    assert {r.doc_seq for r in again.outcomes().where("status = 'inserted'").collect()} == {11, 12}
    assert sorted(r.id for r in store.table().collect()) == ["a", "b", "old"]


def test_the_copy_of_lines_numbered_while_reading_goes_with_the_run(spark, store_root, monkeypatch):
    copies = []
    monkeypatch.setattr(ingest, "remove_own", lambda spark, path, remove=ingest.remove_own: (
        copies.append(path), remove(spark, path)))
    store = LaunchStore(spark, store_root, table_name="copies_" + store_root[-12:])
    store.ensure()
    ingest_documents(_lines(spark, ["a"]), store, stored_order=True)
    assert not any("landed-lines" in path for path in copies)
    result = ingest_documents(_lines(spark, ["b"]), store)
    [copy] = [path for path in copies if "landed-lines" in path]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(copy)
    assert result.outcomes().count() == 1


def test_every_request_has_one_fate_and_is_sent_once(spark, store_root):
    store = LaunchStore(spark, store_root, table_name="requests_" + store_root[-12:])
    store.ensure()
    ingest_documents(_lines(spark, ["old"]), store)
    answers = {1: (200, '{"id":"new"}'), 2: (204, '{"id":"new","name":"later"}'), 3: (200, '{"id":"old"}'),
               4: (500, '{"id":"x"}'), 5: (None, None), 6: (200, "<html>"), 7: (200, '{"id":""}'),
               8: (200, '{"id":"p","payloads":{}}'), 9: (200, '{"id":"new","id":7}')}
    sent = []

    def fetch(requests):
        sent.append(1)
        rows = [(i, *answer) for i, answer in answers.items()]
        return requests.join(spark.createDataFrame(rows, "poll_id int, status_code int, body string"), "poll_id").withColumn(
            "polled_at", F.expr("TIMESTAMP_NTZ'2024-01-01 00:00:00' - make_dt_interval(0, 0, 0, poll_id % 2)"))

    requests = spark.createDataFrame([(i,) for i in answers], "poll_id int")
    for attempt in range(2):
        result, fates = fetch_and_ingest(requests, store, fetch=fetch, run_id="r")
        got = {r.poll_id: (r.status, r.id, r.reason) for r in fates.collect()}
        assert len(sent) == 1
        if attempt == 0:
            assert got == {
                1: ("inserted", "new", None), 2: ("duplicate", "new", None), 3: ("duplicate", "old", None),
                4: ("failed", None, "http 500"), 5: ("failed", None, "no response"), 6: ("failed", None, "bad body"),
                7: ("rejected", None, "Missing or empty required field: id"), 8: ("rejected", None, "bad payloads"),
                9: ("inserted", "7", None)}
            assert result.inserted == 2
    assert sorted(r.id for r in store.table().collect()) == ["7", "new", "old"]
