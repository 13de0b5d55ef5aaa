"""Payload masses, scheduled delays and site turnaround against plain Python over made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from liftoff.plans.measures import payload_masses, scheduled_delays, site_turnaround

START = dt.datetime(2024, 3, 1)


def test_payload_masses_equal_brute_force(spark):
    pick = random.Random(1)
    masses = {i: pick.choice([None, pick.randint(1, 9000)]) for i in range(20)}
    listed = [(pick.choice([0] * 9 + [1, 2, 3, 99]), pick.choice([None, 500, *masses])) for _ in range(400)]
    want = {launch: (0, 0, 0) for launch in range(6)}
    for launch, payload in listed:
        if launch in want:
            mass, (count, unknown, total) = masses.get(payload), want[launch]
            want[launch] = count + 1, unknown + (mass is None), total + (mass or 0)
    got = payload_masses(spark.createDataFrame([(i,) for i in range(6)], "launch_id long"),
                         spark.createDataFrame(listed, "launch_id long, payload_id long"),
                         spark.createDataFrame(list(masses.items()), "payload_id long, mass_kg long")).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == 6


def test_scheduled_delays_in_any_time_zone(spark):
    pick = random.Random(2)
    launches = [(i, START + dt.timedelta(hours=pick.randint(0, 900)) if i % 7 else None) for i in range(60)]
    notices = []
    for _ in range(500):
        published = START + dt.timedelta(hours=12 * pick.randint(0, 70))
        notices.append((pick.randrange(70), pick.choice([published] * 9 + [None]),
                        published + dt.timedelta(minutes=pick.randint(0, 9000)) if pick.random() < 0.9 else None))
    want = {}
    for launch, at in launches:
        known = [(p, planned) for i, p, planned in notices if i == launch and at and p and planned and p <= at]
        planned = max(known)[1] if known else None
        want[launch] = planned, planned and (at - planned).total_seconds() / 60
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):  # its clocks change within these days
            spark.conf.set("spark.sql.session.timeZone", name)
            got = scheduled_delays(spark.createDataFrame(launches, "launch_id long, launched_at timestamp_ntz"),
                                   spark.createDataFrame(notices, "launch_id long, published_at timestamp_ntz, planned_at timestamp_ntz"))
            assert {r[0]: (r[1], r[2]) for r in got.collect()} == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_turnaround_of_busy_and_quiet_sites(spark):
    pick = random.Random(3)
    rows, times = [], defaultdict(list)
    for i in range(500):
        site = pick.choice(['"busy"'] * 8 + ['"x"', '"y"', '{"id":"x"}', "null", None])
        at = pick.choice([START + dt.timedelta(seconds=18 * pick.randint(0, 90_000))] * 9 + [None])
        rows.append((str(i), site, site and site.strip('"'), at))
        if at and site not in (None, "null"):
            times[site].append(at)
    rows.append(("once", '"z"', "z", START))
    times['"z"'].append(START)

    def hours(seconds):
        return float((Decimal(seconds) / 3600).quantize(Decimal("0.01"), ROUND_HALF_UP))

    want = []
    for site, found in times.items():
        found.sort()
        gaps = sorted(int((b - a).total_seconds()) for a, b in zip(found, found[1:]))
        middle = Decimal(gaps[(len(gaps) - 1) // 2] + gaps[len(gaps) // 2]) / 2 if gaps else None
        want.append((site.strip('"'), len(found), *([hours(gaps[0]), hours(middle), hours(gaps[-1])] if gaps else [None] * 3)))
    fields = spark.createDataFrame(rows, "id string, site_key string, launch_site string, launch_ts timestamp_ntz")
    assert sorted(map(tuple, site_turnaround(fields).collect())) == sorted(want)
    assert site_turnaround(fields.limit(0)).count() == 0
