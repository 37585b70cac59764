"""Analyses per observed hour and of revised complaints, against plain loops over their inputs."""

import datetime
import math

import numpy as np
import pytest
from stormlens.operators import complaints, poisson, time_windows
from stormlens.plans import queries
from stormlens.plans.tables import FeedTables

LABELS = {"BURGLARY": "burglary", "FELONY ASSAULT": "assault", "RAPE": "rape"}


def test_later_incidents_do_not_change_earlier_bands(spark, data_root):
    from pyspark.sql import functions as F
    from stormlens.operators import hours
    hourly = FeedTables(spark, f"{data_root}/sf0.001").hourly_incidents
    changed = hourly.withColumn("overall", F.when(F.year("slot_date") >= 2012, 99).otherwise(F.col("overall")))
    before, after = (sorted(map(tuple, hours.yearly_percentiles(h).where("year <= 2012").collect()), key=str) for h in (hourly, changed))
    assert before == after


def test_poisson_without_a_finite_maximum(spark):
    rows = [(s, x, flag, int(y), 2) for s in "ab" for x in range(6) for flag in (0, 1)
            for y in [3 + x if not flag else (x if s == "a" else 0)]]
    model = poisson.fit_poisson(spark.createDataFrame(rows, "segment string, x int, flag int, n int, hours int"), ["x", "flag"], "n", "hours")
    assert model.fit_of("a").status == "ok" and model.fit_of("b").status == "degenerate"
    fitted = sum(2 * math.exp(model.fit_of("a").intercept + model.fit_of("a").slopes[0] * r[1] + model.fit_of("a").slopes[1] * r[2])
                 for r in rows if r[0] == "a")
    assert fitted == pytest.approx(sum(r[3] for r in rows if r[0] == "a"))


def test_windows_share_incidents(spark):
    day = datetime.date(2010, 5, 1)
    # Start and raw end of invented incidents: no end, three hours, an end before the start, 30 years.
    incidents = spark.createDataFrame(
        [(day, 60, None, None), (day, 60, "05/01/2010", "03:00:00"), (day, 120, "04/01/2010", "03:00:00"),
         (datetime.date(1990, 1, 1), 0, "01/01/2020", "00:00:00"), (day, 1440, "05/02/2010", "00:10:00")],
        "slot_date date, slot_minute int, cmplnt_to_dt string, cmplnt_to_tm string")
    observations = spark.createDataFrame(
        [(day, 60, 50, 0, 0, 0, 40), (day, 120, 60, 0, 0, 0, 40), (day + datetime.timedelta(1), 0, 70, 0, 0, 0, 40)],
        "slot_date date, slot_minute int, temp int, rain int, snow int, fog int, humidity int")
    found = {r.temp: r for r in time_windows.window_weighted_frequency(time_windows.incident_windows(incidents), observations).collect()}
    always = 1 / ((datetime.date(2020, 1, 1) - datetime.date(1990, 1, 1)).days * 24 + 1)
    assert {t: r.certain for t, r in found.items()} == {50: 1, 60: 1, 70: 1}
    for temp, weight in {50: 4 / 3, 60: 4 / 3, 70: 1}.items():
        assert found[temp].weight == pytest.approx(weight + always, rel=1e-12)


def test_windows_are_cut_at_the_years(spark):
    new_year, hour = datetime.datetime(2010, 1, 1), datetime.timedelta(hours=1)
    first = int((new_year - datetime.datetime(1970, 1, 1)) / hour)
    end = first + 365 * 24
    # (first slot, last slot, incidents): wholly before or after 2010, at its edges and across them.
    windows = [(first - 9, first - 1, 5), (first - 1, first - 1, 2), (end, end, 3), (end, end + 9, 4), (first, first, 1),
               (end - 1, end - 1, 6), (first - 1, first, 8), (end - 1, end + 2, 8), (first - 5000, end + 5000, 7), (-90000, -80000, 1)]
    slots = [first - 1, first, first + 1, end - 1, end]
    times = [datetime.datetime(1970, 1, 1) + s * hour for s in slots]
    observations = spark.createDataFrame([(t.date(), t.hour * 60, k, 0, 0, 0, 40) for k, t in enumerate(times)],
                                         "slot_date date, slot_minute int, temp int, rain int, snow int, fog int, humidity int")
    windows_table = spark.createDataFrame(windows, "first_slot int, last_slot int, n long")
    found = {r.temp: r for r in time_windows.window_weighted_frequency(windows_table, observations, (2010, 2010)).collect()}
    assert {t: r.certain for t, r in found.items()} == {1: 1, 2: 0, 3: 6}
    for temp, r in found.items():
        assert r.weight == pytest.approx(sum(n / (b - a + 1) for a, b, n in windows if a <= slots[temp] <= b), rel=1e-12)


def test_no_filter_parses_the_end_of_a_window(spark, sf0001):
    t = FeedTables(spark, sf0001)
    windows = time_windows.incident_windows(complaints.drop_malformed_incidents(t.raw_complaints))
    found = time_windows.window_weighted_frequency(windows, t.observations)
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    filters = [line for line in plan if "Filter" in line]
    assert any("cmplnt_fr_dt" in f for f in filters) and not any("cmplnt_to_dt" in f for f in filters)
