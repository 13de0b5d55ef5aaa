"""The launch summary and the four launch reports.

All reports take the typed projection of ``liftoff.plans.fields`` (or any
DataFrame with the same columns) and return small DataFrames.  Rounded values
are computed exactly from integer sums and counts, then returned as DOUBLE.
NULL sorts last in ascending order and first in descending order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftoff.functions import expr
from liftoff.functions.exact import ratio_half_up
from liftoff.functions.jsonfields import field_text, parse_document
from liftoff.operators.rank import top_k_with_ties
from liftoff.schema import DELAY, KEY, MASS, RAW

SUCCESS = "coalesce(success, false)"


def launch_aggregates(fields: DataFrame) -> DataFrame:
    """One row, also for no input: launch count, successful count and the
    unrounded mean of each measure (NULL when no value)."""
    return fields.agg(
        F.count(F.lit(1)).alias("total_launches"),
        F.count_if(expr(SUCCESS)).alias("total_successful_launches"),
        F.avg(MASS).cast("double").alias("average_payload_mass"),
        F.avg(DELAY).cast("double").alias("average_launch_delay_minutes"),
    )


def launch_performance_by_year(fields: DataFrame) -> DataFrame:
    """Per launch year: successful and total launches and the success percentage
    to two places.  Unknown outcomes stay in the total; a missing date forms
    the NULL year, sorted last."""
    grouped = fields.groupBy("launch_year").agg(
        F.count_if(expr(SUCCESS)).alias("successful_launches"),
        F.count(F.lit(1)).alias("total_launches"),
    )
    return grouped.select(
        F.col("launch_year").cast("int").alias("launch_year"),
        "successful_launches",
        "total_launches",
        expr(ratio_half_up("successful_launches * 100", "total_launches", 2))
        .alias("success_rate_percentage"),
    ).orderBy(F.col("launch_year").asc_nulls_last())


def launch_delay_by_year(fields: DataFrame) -> DataFrame:
    """Per launch year: mean and longest delay in hours, to two places; NULL
    when the year has no delay value."""
    grouped = fields.groupBy("launch_year").agg(
        F.sum(DELAY).alias("_sum"), F.count(DELAY).alias("_n"), F.max(DELAY).alias("_max"))
    return grouped.select(
        F.col("launch_year").cast("int").alias("launch_year"),
        expr(ratio_half_up("_sum", "_n * 60", 2)).alias("average_delay_hours"),
        expr(ratio_half_up("_max", "60", 2)).alias("max_delay_hours"),
    ).orderBy(F.col("launch_year").asc_nulls_last())


def launch_site_utilization(fields: DataFrame) -> DataFrame:
    """Per launch site: launch count and mean payload mass to five places,
    busiest first.  Sites group by JSON value, so JSON null and an absent site
    are separate rows (both with a NULL ``launch_site_id``)."""
    grouped = fields.groupBy("site_key", "launch_site").agg(
        F.count(F.lit(1)).alias("total_launches"),
        F.sum(MASS).alias("_sum"), F.count(MASS).alias("_n"))
    return grouped.orderBy(
        F.col("total_launches").desc(), F.col("launch_site").asc_nulls_last(),
        F.col("site_key").asc_nulls_last(),
    ).select(
        F.col("launch_site").alias("launch_site_id"),
        "total_launches",
        expr(ratio_half_up("_sum", "_n", 5)).alias("average_payload_mass_kg"),
    )


def top_payload_masses(launches: DataFrame, k: int = 5, name_sql: str = "mission_name",
                       name_source: str = "mission_name") -> DataFrame:
    """Launches whose rank by payload mass (heaviest first, NULL first) is at
    most ``k``, all ties kept; ordered by rank, then id.

    ``name_source`` is the column carried to the result and ``name_sql`` the
    expression over it giving the mission name, so a name held inside a stored
    document is only extracted for the few result rows.
    """
    narrow = launches.select(KEY, MASS, name_source)
    top = top_k_with_ties(narrow, MASS, k, rank_col="launch_rank")
    return top.select(
        KEY, expr(name_sql).alias("mission_name"), MASS, "launch_rank",
    ).orderBy("launch_rank", KEY)


def top_payload_masses_stored(stored: DataFrame, k: int = 5) -> DataFrame:
    """``top_payload_masses`` over the stored table itself."""
    return top_payload_masses(
        stored, k, name_sql=field_text(parse_document(RAW), "name"), name_source=RAW)
