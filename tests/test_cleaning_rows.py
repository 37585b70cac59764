"""Cleaning rules on small invented feeds, including every kind of defect the rules handle.

All rows below are made up for the tests.
"""

import datetime

import pytest

from stormlens import schemas
from stormlens.operators import align, complaints, weather
from stormlens.operators.complaints import DictionaryError, _pin_permutation

D = datetime.date

WEATHER = [
    # station, obs_time, report_type, temp, present_weather, humidity
    ("X", "2010-03-05T09:51:00", "FM-15", "41", "-RA:02 BR:1 |RA |RA", "89"),
    ("X", "2010-03-05T10:29:00", "FM-15", "42", None, "85"),
    ("X", "2010-03-05T10:30:00", "FM-16", "-1", "SN:03 FZFG:2 |SN |", "70"),
    ("X", "2010-03-05T11:51:00", "FM-15", "44s", None, "60"),
    ("X", "2010-03-05T12:51:00", "FM-15", None, None, "60"),
    ("X", "2010-03-05T13:51:00", "FM-15", "45", None, "*"),
    ("X", "2010-03-05T14:51:00", "FM-15", "*", None, "55"),
    ("X", "2010-03-05T15:10:00", "FM-16", "46", None, "54"),
    ("X", "2010-03-05T23:51:00", "FM-15", "38", "|RA |", "64"),
    ("X", "2010-03-05T23:51:00", "FM-15", "38", "|RA |", "64"),          # exact copy
    ("X", "2010-02-30T05:51:00", "FM-15", "30", None, "50"),             # impossible day
    ("X", "2010-03-06T24:00:00", "FM-15", "30", None, "50"),             # impossible hour
    ("station", "obs_time", "report_type", "dry_bulb_temp", "present_weather", "relative_humidity"),
]

COMPLAINTS = [
    # num, date, time, label
    ("1", "03/05/2010", "09:30:00", "BURGLARY"),
    ("2", "03/05/2010", "10:29:59", "FELONY ASSAULT"),
    ("3", "03/05/2010", "10:30:00", "BURGLARY"),
    ("4", "03/05/2010", "15:00:00", "ROBBERY"),
    ("5", "03/05/2010", "23:45:00", "ROBBERY"),
    ("6", "03/06/2010", "00:10:00", "ROBBERY"),
    ("7", "12/31/2005", "10:00:00", "BURGLARY"),
    ("8", "03/05/2010", "10:00:00", None),
    ("9", None, "10:00:00", "ARSON"),
    ("10", "03/05/2010", "10:00", "ARSON"),
    ("11", "03/05/2010", "10:00:00", "THEFT, OTHER"),
    ("12", "02/30/2011", "10:00:00", "ARSON"),
    ("13", "03/05/2010", "1O:00:00", "ARSON"),
    ("14", "03/05/2010", "24:00:00", "ARSON"),
    ("15", "03/05/2010", "10:00:00.5", "ROBBERY"),
    ("16", "2010-03-05", "10:00:00", "ROBBERY"),
    ("CMPLNT_NUM", "CMPLNT_FR_DT", "CMPLNT_FR_TM", "OFNS_DESC"),
]


def weather_frame(spark, rows=WEATHER):
    full = [(s, t, r, "7", tmp, None, pw, h, None, None, None, None, None) for s, t, r, tmp, pw, h in rows]
    return spark.createDataFrame(full, schemas.WEATHER_FEED)


def complaint_frame(spark, rows=COMPLAINTS):
    full = [(n, d, t, None, None, None, None, None, lab, *([None] * 8)) for n, d, t, lab in rows]
    return spark.createDataFrame(full, schemas.COMPLAINT_FEED)


def test_one_clean_reading_per_slot(spark):
    obs = {(r.slot_date, r.slot_minute): tuple(r)[2:] for r in weather.clean_observations(weather_frame(spark)).collect()}
    assert obs[(D(2010, 3, 5), 600)] == (41, 1, 0, 0, 89)        # earliest reading wins
    assert obs[(D(2010, 3, 5), 660)] == (-1, 0, 1, 1, 70)        # half hour rounds up; FZFG is fog
    assert obs[(D(2010, 3, 5), 900)] == (None, 0, 0, 0, 55)      # '*' hides the later good reading
    assert obs[(D(2010, 3, 5), 1440)] == (38, 0, 0, 0, 64)       # same day; codes after '|' ignored
    assert (D(2010, 3, 5), 720) not in obs                       # '44s' dropped
    assert len(obs) == 4


def test_strict_rollover(spark):
    obs = {(r.slot_date, r.slot_minute): tuple(r)[2:]
           for r in weather.clean_observations(weather_frame(spark), strict=True, rollover=True).collect()}
    assert obs[(D(2010, 3, 5), 900)] == (46, 0, 0, 0, 54)
    assert obs[(D(2010, 3, 6), 0)] == (38, 0, 0, 0, 64)
    assert all(m < 1440 for _, m in obs)


def test_dictionary_without_enough_labels_fails(spark):
    with pytest.raises(DictionaryError):
        complaints.offence_dictionary(complaint_frame(spark))


def test_pin_swaps_apply_in_order():
    # three sequential swaps, the second moving a label the first displaced
    moves = _pin_permutation({"A": 9, "B": 3, "C": 45}, [("A", 3), ("B", 9), ("C", 45)])
    position = {9: 9, 3: 3, 45: 45}
    position.update(moves)
    assert position[9] == 3 and position[3] == 9 and position[45] == 45


def test_clean_incidents_and_alignment(spark):
    raw = complaint_frame(spark)
    labels = sorted({r[3] for r in COMPLAINTS[:-1] if r[3]})
    dictionary = spark.createDataFrame(list(enumerate(labels)), schemas.DICTIONARY)
    inc = complaints.clean_incidents(raw, dictionary, keep_label=True)
    got = sorted((r.slot_date, r.slot_minute, r.label) for r in inc.collect())
    assert (D(2010, 3, 5), 600, "THEFT, OTHER") in got
    assert (D(2005, 12, 31), 600, "BURGLARY") in got              # no year filter when cleaning
    assert (D(2010, 3, 5), 600, "ROBBERY") in got                 # fractional seconds are fine
    assert len(got) == 9                                          # 8, 9, 10, 12, 13, 14, 16 and header dropped
    obs = weather.clean_observations(weather_frame(spark))
    enriched = align.enriched_incidents(complaints.filter_years(inc), obs)
    per_slot = sorted((r.slot_minute, r.label) for r in enriched.collect())
    assert per_slot == [(600, "BURGLARY"), (600, "FELONY ASSAULT"), (600, "ROBBERY"), (600, "THEFT, OTHER"),
                        (660, "BURGLARY"), (1440, "ROBBERY")]


def test_time_check_reasons(spark):
    rows = {r.cmplnt_num: r for r in complaints.complaint_time_check(complaint_frame(spark)).collect()}
    assert rows["8"].reason == "label" and rows["9"].reason == "date" and rows["10"].reason == "time"
    assert rows["12"].reason == "date" and rows["13"].reason == "time" and rows["14"].reason == "time"
    assert rows["1"].reason is None and rows["1"].slot_minute == 600
    assert "CMPLNT_NUM" not in rows


def test_unknown_labels_get_minus_one(spark):
    dictionary = spark.createDataFrame([(0, "BURGLARY")], schemas.DICTIONARY)
    types = {r.type for r in complaints.clean_incidents(complaint_frame(spark), dictionary).collect()}
    assert types == {0, -1}
