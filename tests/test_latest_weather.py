"""The last reading before an incident, and rates of rarely seen weather, against plain loops."""

import datetime
import math
from collections import defaultdict
import random

import pytest

from stormlens import presets
from stormlens.operators import align, hours, weather
from stormlens.plans import queries
from stormlens.plans.tables import FeedTables

MINUTE = datetime.timedelta(minutes=1)


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_each_incident_takes_the_last_reading_before_it(spark, data_root, name):
    t = FeedTables(spark, f"{data_root}/{name}")
    best = {}
    for r in weather.usable_readings(t.raw_weather, strict=True).collect():
        ties = [(r[c] is not None, r[c] or "") for c in ("report_type", "dry_bulb_temp", "relative_humidity", "present_weather")]
        if r.obs_ts not in best or ties < best[r.obs_ts][0]:
            best[r.obs_ts] = ties, tuple(r[c] for c in presets.CONDITION)
    rows = queries.incident_weather_asof(spark, f"{data_root}/{name}").collect()
    found = 0
    for r in rows:
        times = [r.started - k * MINUTE for k in range(181)]
        seen = next((t for t in times if t in best), None)  # readings are made on whole minutes here
        assert r.observed == seen
        if seen:
            assert (r.age_minutes, tuple(r[c] for c in presets.CONDITION)) == ((r.started - seen) / MINUTE, best[seen][1])
            found += 1
        else:
            assert r.age_minutes is None and r.temp is None
    incidents = t.segment_incidents.count()
    assert len(rows) == incidents and found > incidents / 2
    coverage = queries.weather_coverage_gain(spark, f"{data_root}/{name}").collect()
    assert sum(r.latest_matched for r in coverage) == found and sum(r.incidents for r in coverage) == incidents


def test_gaps_seconds_and_month_ends(spark):
    def at(text):
        return datetime.datetime.fromisoformat(text)

    readings = [("2010-02-28 23:51:00", 1), ("2010-03-01 00:10:30", 2), ("2010-03-01 00:10:45", 3), ("2010-03-14 02:30:00", 4)]
    made = spark.createDataFrame([(at(t), k, 0, 0, 0, 50) for t, k in readings], "obs_ts timestamp_ntz, temp int, rain int, snow int, fog int, humidity int")
    wanted = {"2010-02-28 23:50:00": None, "2010-02-28 23:51:00": 1, "2010-03-01 00:10:00": 1, "2010-03-01 00:11:00": 3,
              "2010-03-01 03:10:00": 3, "2010-03-01 03:11:00": None, "2010-03-14 05:30:00": 4, "2010-03-14 05:31:00": None}
    incidents = spark.createDataFrame([(at(t),) for t in wanted] * 2, "started timestamp_ntz")
    for limit in (100, 0):  # broadcast, then too large for it
        rows = align.latest_reading(incidents, made, limit=limit).collect()
        assert len(rows) == 2 * len(wanted) and all(r.temp == wanted[str(r.started)] for r in rows)


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_reliable_rates(spark, data_root, name):
    hourly = FeedTables(spark, f"{data_root}/{name}").hourly_incidents.collect()
    rows = queries.reliable_condition_ranking(spark, f"{data_root}/{name}").collect()
    for segment in presets.SEGMENTS:
        seen = defaultdict(list)
        for h in hourly:
            seen[tuple(h[c] for c in presets.CONDITION)].append(h[segment])
        n_all, k = len(hourly), len(seen)
        mean = sum(map(sum, seen.values())) / n_all
        rate = {c: sum(x) / len(x) for c, x in seen.items()}
        within = sum((v - rate[c]) ** 2 for c, x in seen.items() for v in x) / (n_all - k)
        between = ((sum(len(x) * (rate[c] - mean) ** 2 for c, x in seen.items()) - (k - 1) * within)
                   / (n_all - sum(len(x) ** 2 for x in seen.values()) / n_all))
        mine = sorted((r for r in rows if r.segment == segment), key=lambda r: r.position)
        assert len(mine) == k and [r.position for r in mine] == list(range(1, k + 1))
        for r in mine:
            c = tuple(r[c] for c in presets.CONDITION)
            wanted = mean + (rate[c] - mean) * r.hours / (r.hours + within / between) if between > 0 else mean
            assert (r.hours, r.incidents) == (len(seen[c]), sum(seen[c])) and r.reliable_rate == pytest.approx(wanted)
        assert mine == sorted(mine, key=lambda r: (-r.reliable_rate, *[r[c] for c in presets.CONDITION]))


def test_shrinking_recovers_planted_rates(spark):
    """Made-up hours: conditions with known rates, some seen for two hours only."""
    draw = random.Random(4)
    planted = {k: draw.gauss(20, 3) for k in range(200)}
    made = [(k, 0, 0, 0, 50, max(0, round(draw.gauss(rate, math.sqrt(rate)))), 0, 0, 0)
            for k, rate in planted.items() for _ in range(2 if k % 2 else 100)]
    hourly = spark.createDataFrame(made, "temp int, rain int, snow int, fog int, humidity int, overall long, burglary long, assault long, rape long")
    rows = hours.reliable_rates(hourly).collect()
    rare = [r for r in rows if r.segment == "overall" and r.hours == 2]
    error = {c: sum((r[c] - planted[r.temp]) ** 2 for r in rare) for c in ("rate", "reliable_rate")}
    assert error["reliable_rate"] < 0.8 * error["rate"]
    assert {r.reliable_rate for r in rows if r.segment == "rape"} == {0}
    one = hours.reliable_rates(hourly.limit(1)).where("segment = 'overall'").first()
    assert one.reliable_rate == one.rate and hours.reliable_rates(hourly.limit(0)).count() == 0
