"""Feeds that change during a session, oversized numbers and segments without rows."""

import shutil

import pytest
from stormlens.functions.numbers import bucket, is_integer_text, plain_decimal
from stormlens.operators.regression import with_squares
from stormlens.operators.risk import snap_requests
from stormlens.plans import queries

FEEDS = ("complaint_feed", "weather_feed")


def test_replaced_feeds_give_new_answers(spark, sf0001, sf001, scratch_dir):
    asked = [queries.condition_frequency, queries.weather_flag_counts, queries.offence_counts]
    answers = []
    for source in (sf0001, sf001):
        for feed in FEEDS:
            shutil.copyfile(f"{source}/{feed}.parquet", f"{scratch_dir}/{feed}.parquet")
        answers.append([sorted(map(tuple, q(spark, scratch_dir).collect())) for q in asked])
        assert not spark.sparkContext._jsc.getPersistentRDDs()
    assert answers[1] == [sorted(map(tuple, q(spark, sf001).collect())) for q in asked]
    assert all(a != b for a, b in zip(*answers))


def test_oversized_numbers_are_no_error(spark):
    values = ["99999999999", "2147483647", "-2147483648", "55\n", "55", "1e2", None]
    rows = spark.createDataFrame([(k, v, "50", "on", None, None) for k, v in enumerate(values)],
                                 "request_id long, temperature string, humidity string, rain string, snow string, fog string")
    assert [r.request_id for r in snap_requests(rows).where("valid").collect()] == [4]
    whole = rows.select(is_integer_text("temperature").alias("ok")).collect()
    assert [r.ok for r in whole] == [False, True, True, False, True, False, False]
    assert rows.where(plain_decimal("temperature").isNull()).count() == 3
    ints = spark.createDataFrame([(2147483647, 1), (-2147483648, 2), (99999, 3), (25, 4)], "temp int, humidity int")
    for mode in ("truncate", "floor", "half_even"):
        found = [r.b for r in ints.select(bucket("temp", mode).alias("b")).collect()]
        assert found[0] is None and found[3] == (20 if mode == "half_even" else 30)
    assert [r.temp2 for r in with_squares(ints).collect()] == [None, None, None, 625]
