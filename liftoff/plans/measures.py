"""Real measures of launches, for use in place of the drawn ones, and how often sites launch.

Payload masses come from the records of the payloads, delays from published
schedule notices.  Both take plain tables, so any source of them will do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftoff.functions import expr
from liftoff.functions.casts import microseconds
from liftoff.functions.exact import ratio_half_up
from liftoff.operators.neighbours import in_ranges, with_previous, with_running_total

HOUR = 3_600_000_000  # microseconds


def payload_masses(launches: DataFrame, payloads: DataFrame, records: DataFrame) -> DataFrame:
    """Payloads, those of unknown mass and the total known mass of every launch.

    ``launches`` has a row per ``launch_id``, ``payloads`` one per listing
    (``launch_id``, ``payload_id``), and ``records`` one per payload with its
    ``mass_kg``.  A payload that is listed twice counts twice.
    """
    # Listings without a payload id would all meet in one task of the join.
    named = payloads.where("payload_id IS NOT NULL").join(records.select("payload_id", "mass_kg"), "payload_id", "left")
    masses = named.select("launch_id", "mass_kg").union(
        payloads.where("payload_id IS NULL").select("launch_id", F.lit(None).cast("long")))
    totals = masses.groupBy("launch_id").agg(
        F.count(F.lit(1)).alias("payload_count"), F.count_if(F.col("mass_kg").isNull()).alias("unknown_payloads"),
        F.sum("mass_kg").cast("long").alias("total_payload_mass_kg"))
    return launches.select("launch_id").join(totals, "launch_id", "left").na.fill(0, totals.columns[1:])


def scheduled_delays(launches: DataFrame, notices: DataFrame) -> DataFrame:
    """When every launch was last scheduled for, and its delay against that in minutes.

    ``launches`` has a row per ``launch_id`` with ``launched_at``; ``notices`` have
    ``launch_id``, ``published_at`` and ``planned_at``.  The notice published last, at or
    before the launch, counts; of several at that time, the one with the latest plan.
    """
    whole = notices.where("published_at IS NOT NULL AND planned_at IS NOT NULL")
    last = whole.join(launches, "launch_id").where("published_at <= launched_at").groupBy("launch_id").agg(
        F.max(F.struct("published_at", "planned_at")).alias("notice"))
    late = f"{microseconds('launched_at')} - {microseconds('scheduled_at')}"
    return launches.join(last, "launch_id", "left").withColumn("scheduled_at", F.col("notice.planned_at")).select(
        "launch_id", "scheduled_at", expr(f"CAST({late} AS DOUBLE) / 60000000").alias("delay_minutes"))


def site_turnaround(fields: DataFrame) -> DataFrame:
    """Shortest, median and longest time between successive launches of every site, in hours to two places.

    Takes the typed projection of ``liftoff.plans.fields``.  Launches without a site
    or a readable date are passed over; a site with one launch has no times.  Rows
    are dealt out by time within a site, so a busy site is spread over many tasks.
    """
    launches = fields.where("site_key <> 'null' AND launch_ts IS NOT NULL").select(
        "site_key", "launch_site", "id", expr(microseconds("launch_ts")).alias("at"))
    order = ["at", "id"]
    following = with_previous(in_ranges(launches, ["site_key"], order), ["site_key"], order, "at")
    gaps = following.select("site_key", "launch_site", "id", (F.col("at") - F.col("previous")).alias("gap"))
    order = ["gap", "id"]  # no gap sorts first
    placed = with_running_total(in_ranges(gaps.withColumn("one", F.lit(1)), ["site_key"], order), ["site_key"], order,
                                "one", "place")
    counts = gaps.groupBy("site_key").agg(F.count(F.lit(1)).alias("total_launches"))
    # The first place has no gap, so the middle of the others is one further on.
    middle = [f"sum(CASE WHEN place = 1 + {place} THEN gap END)" for place in ("total_launches div 2", "(total_launches + 1) div 2")]
    return placed.join(counts, "site_key").groupBy("site_key").agg(
        F.first("launch_site").alias("launch_site_id"), F.max("total_launches").alias("total_launches"),
        F.min("gap").alias("shortest"), expr(" + ".join(middle)).alias("middle_two"), F.max("gap").alias("longest")).select(
        "launch_site_id", "total_launches",
        expr(ratio_half_up("shortest", str(HOUR), 2)).alias("shortest_gap_hours"),
        expr(ratio_half_up("middle_two", str(2 * HOUR), 2)).alias("median_gap_hours"),
        expr(ratio_half_up("longest", str(HOUR), 2)).alias("longest_gap_hours"))
