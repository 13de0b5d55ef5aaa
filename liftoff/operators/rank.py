"""Ranking by one value with ties (SQL RANK), without a single-task sort of all rows.

``rank = 1 + number of rows strictly ahead``: ties share a rank and leave gaps.
Ranks are computed per distinct value and joined back, so only distinct values
(or, for a top-k, at most k values) ever meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftoff.session import work_dir


def _order(col: Column, descending: bool, nulls_first: bool) -> Column:
    if descending:
        return col.desc_nulls_first() if nulls_first else col.desc_nulls_last()
    return col.asc_nulls_first() if nulls_first else col.asc_nulls_last()


def _not_behind(col: Column, cut, descending: bool, nulls_first: bool) -> Column:
    """Whether a value ranks no lower than ``cut``."""
    if cut is None:
        return col.isNull() if nulls_first else F.lit(True)
    ahead = col >= F.lit(cut) if descending else col <= F.lit(cut)
    return col.isNull() | ahead if nulls_first else ahead


def top_k_with_ties(df: DataFrame, value: str, k: int = 5, rank_col: str = "rank",
                    descending: bool = True, nulls_first: bool = True) -> DataFrame:
    """Rows whose rank by ``value`` is at most ``k``, every tie at the cut kept.

    The k leading values come from a distributed top-k (each partition keeps
    its own k, then k * partitions rows are merged); a row qualifies exactly
    when its value is among them, and its rank follows from that list alone.
    The rank table has at most k rows, so broadcasting it is bounded.

    The value at the cut is looked up first, by reading that column alone.  As a
    filter it then spares the scan most other columns, where files tell the range
    of their values.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    order = _order(F.col(value), descending, nulls_first)
    leading = df.select(value).orderBy(order).limit(k).collect()
    if leading:
        df = df.where(_not_behind(F.col(value), leading[-1][0], descending, nulls_first))
    leaders = df.select(value).orderBy(order).limit(k)
    ranked = leaders.select(
        F.col(value).alias("_rank_value"),
        F.rank().over(Window.orderBy(_order(F.col(value), descending, nulls_first)))
        .cast("long").alias(rank_col),
    ).dropDuplicates(["_rank_value"])
    joined = df.join(F.broadcast(ranked), F.col(value).eqNullSafe(F.col("_rank_value")))
    return joined.drop("_rank_value")


def ranged_counts(df: DataFrame, value: str, order: Column, ranges: int) -> DataFrame:
    """Every distinct value with its rows ``_n`` and its ``_range`` in rank order."""
    counts = df.groupBy(F.col(value).alias("_rank_value")).agg(F.count(F.lit(1)).alias("_n"))
    return counts.repartitionByRange(ranges, order).withColumn("_range", F.spark_partition_id())


def rank_all(df: DataFrame, value: str, rank_col: str = "rank",
             descending: bool = True, nulls_first: bool = True,
             ranges: int | None = None) -> DataFrame:
    """Every row with its rank by ``value`` (NULLs tie with each other).

    Rows are counted per distinct value (partial aggregation first, so a value
    shared by many rows is cheap).  The rank of a value is one plus the rows of
    all values ahead of it, a prefix sum computed without a single-task step:
    distinct values are range-partitioned in rank order, each range's total is
    summed (one row per range, so the offsets table is tiny), and running sums
    within each range add to its offset.  The ranks then join back on the value.
    The ranged counts are written once, so that totals and running sums agree on
    where each range begins.
    """
    spark = df.sparkSession
    if ranges is None:
        ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _order(F.col("_rank_value"), descending, nulls_first)
    path = work_dir(spark, "ranked-values")
    ranged_counts(df, value, order, ranges).write.parquet(path)
    ranged = spark.read.parquet(path)
    totals = ranged.groupBy("_range").agg(F.sum("_n").alias("_total"))
    offsets = totals.select(
        "_range", "_total",
        F.coalesce(F.sum("_total").over(Window.orderBy("_range").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = ranged.join(F.broadcast(offsets.drop("_total")), "_range").select(
        "_rank_value", "_n",
        (F.lit(1) + F.col("_offset") + F.coalesce(F.sum("_n").over(within), F.lit(0)))
        .cast("long").alias(rank_col),
    )
    total = offsets.agg(F.max_by(F.col("_offset") + F.col("_total"), "_range")).first()[0] or 0
    often = F.col("_n") * ranges > total
    ranked = F.col(value).eqNullSafe(F.col("_rank_value"))
    hot = F.broadcast(spark.createDataFrame(ranks.where(often).collect(), ranks.schema))
    rest = df.join(hot, ranked, "left_anti").join(ranks.where(~often), ranked)
    return df.join(hot, ranked).unionByName(rest).drop("_rank_value", "_n")
