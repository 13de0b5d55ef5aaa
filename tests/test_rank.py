"""Ranking with ties against a brute-force rank, and first-arrival dedup."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from liftoff.operators.dedup import first_arrival_per_key, first_row_per_key, new_keys
from liftoff.operators.rank import rank_all, ranged_counts, top_k_with_ties


def brute_rank(values, descending=True):
    """SQL RANK with NULL ranked first (descending) or last (ascending)."""
    def ahead(a, b):  # is b strictly ahead of a?
        if a == b:
            return False
        if a is None:
            return False if descending else True
        if b is None:
            return descending
        return b > a if descending else b < a
    return [1 + sum(ahead(a, b) for b in values) for a in values]


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_rank_all_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    vals = [rnd.choice([None, *range(12)]) for _ in range(200)]
    df = spark.createDataFrame(list(enumerate(vals)), "i int, v int").repartition(5)
    got = {r.i: r.rank for r in rank_all(df, "v").collect()}
    want = brute_rank(vals)
    assert got == dict(enumerate(want))


@pytest.mark.parametrize("seed, k", [(3, 1), (4, 5), (5, 40)])
def test_top_k_with_ties_matches_brute_force(spark, seed, k):
    rnd = random.Random(seed)
    vals = [rnd.choice([None, *range(8)]) for _ in range(150)]
    df = spark.createDataFrame(list(enumerate(vals)), "i int, v int").repartition(6)
    got = {r.i: r.rank for r in top_k_with_ties(df, "v", k).collect()}
    want = {i: r for i, r in enumerate(brute_rank(vals)) if r <= k}
    assert got == want


def test_top_k_ascending_nulls_last(spark):
    vals = [3, None, 1, 1, 2]
    df = spark.createDataFrame(list(enumerate(vals)), "i int, v int")
    got = {r.i: r.rank for r in top_k_with_ties(df, "v", 2, descending=False, nulls_first=False).collect()}
    assert got == {2: 1, 3: 1}


def test_top_k_on_empty_input(spark):
    df = spark.createDataFrame([], "i int, v int")
    assert top_k_with_ties(df, "v", 5).count() == 0


def test_first_row_per_key(spark):
    rows = [("a", 5, "late"), ("a", 2, "early"), ("b", 9, "only"), ("a", 7, "later")]
    df = spark.createDataFrame(rows, "id string, doc_seq long, body string").repartition(3)
    got = {r.id: (r.doc_seq, r.body, r.copies) for r in first_row_per_key(df).collect()}
    assert got == {"a": (2, "early", 3), "b": (9, "only", 1)}
    narrow = {r.id: (r.doc_seq, r.copies) for r in first_arrival_per_key(df).collect()}
    assert narrow == {"a": (2, 3), "b": (9, 1)}


def test_first_arrival_with_two_order_columns(spark):
    rows = [("a", 2, 1), ("a", 1, 9), ("a", 1, 3)]
    df = spark.createDataFrame(rows, "id string, run int, seq int")
    got = first_arrival_per_key(df, order=("run", "seq")).first()
    assert (got.run, got.seq, got.copies) == (1, 3, 3)


def test_new_keys_compares_keys_exactly(spark):
    cands = spark.createDataFrame([("a",), ("A",), (" a",), ("b",)], "id string")
    stored = spark.createDataFrame([("a",), ("c",)], "id string")
    assert sorted(r.id for r in new_keys(cands, stored).collect()) == [" a", "A", "b"]


@pytest.mark.parametrize("ranges", [1, 3, 16])
def test_rank_all_over_many_ranges(spark, ranges):
    rnd = random.Random(ranges)
    vals = [rnd.choice([None, *range(40)]) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(vals)), "i int, v int").repartition(4)
    got = {r.i: r.rank for r in rank_all(df, "v", ranges=ranges).collect()}
    assert got == dict(enumerate(brute_rank(vals)))
    asc = {r.i: r.rank for r in rank_all(df, "v", ranges=ranges, descending=False, nulls_first=False).collect()}
    assert asc == dict(enumerate(brute_rank(vals, descending=False)))


def test_rank_all_has_no_window_over_all_values(spark):
    df = spark.createDataFrame([(i, i % 7) for i in range(50)], "i int, v int")
    plan = rank_all(df, "v")._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    # One window runs over the per-range totals (at most one row per range);
    # the other is partitioned by range.
    assert len(windows) == 2
    assert any(re.search(r"\], \[_range#\d+\], \[", w) for w in windows)
    ranged = ranged_counts(df, "v", F.col("_rank_value").desc(), 4)
    assert "rangepartitioning" in ranged._jdf.queryExecution().executedPlan().toString().lower()


def test_rank_all_does_not_depend_on_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = rank_all(spark.range(0, 400_000, 1, 8), "id", ranges=16)
        assert ranked.where("rank <> 400000 - id").count() == 0
        assert ranked.count() == 400_000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_a_value_of_half_the_rows_stays_where_it_is(spark):
    rows = [(i, 0 if i % 2 else i) for i in range(400)]
    ranked = rank_all(spark.createDataFrame(rows, "i int, v int"), "v", ranges=8)
    assert {r.i: r["rank"] for r in ranked.collect()} == {
        i: 1 + sum(other > v for _, other in rows) for i, v in rows}
    joins = [line for line in ranked._jdf.queryExecution().executedPlan().toString().splitlines() if "BroadcastHashJoin" in line]
    assert any("Inner" in line for line in joins) and any("LeftAnti" in line for line in joins)


def test_top_k_scans_other_columns_only_near_the_cut(spark, tmp_path):
    spark.range(1000).selectExpr("id AS v", "'x' AS document").write.parquet(f"{tmp_path}/t")
    top = top_k_with_ties(spark.read.parquet(f"{tmp_path}/t"), "v", 3)
    assert sorted((r.v, r.rank) for r in top.collect()) == [(997, 3), (998, 2), (999, 1)]
    assert "GreaterThanOrEqual(v,997)" in top._jdf.queryExecution().executedPlan().toString()
