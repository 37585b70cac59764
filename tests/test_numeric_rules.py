"""Bucket rounding, mid-rank percentiles and request snapping."""

from pyspark.sql import functions as F

from stormlens.functions.numbers import bucket
from stormlens.operators import risk

VALUES = [-16, -15, -14, -6, -5, 4, 5, 25, 104, 105]
EXPECTED = {
    "truncate": [-10, -10, 0, 0, 0, 0, 10, 30, 100, 110],
    "floor": [-20, -10, -10, -10, 0, 0, 10, 30, 100, 110],
    "half_even": [-20, -20, -10, -10, 0, 0, 0, 20, 100, 100],
}


def test_bucket_modes(spark):
    df = spark.createDataFrame([(v,) for v in VALUES], "x int")
    for mode, want in EXPECTED.items():
        got = [r[0] for r in df.select(bucket("x", mode)).collect()]
        assert got == want, mode


def test_midrank_percentiles(spark):
    scores = spark.createDataFrame([("s", v) for v in [-1.9, -0.9, 0.2, 0.9, 2.5]], "segment string, prediction double")
    got = sorted((r.score, r.percentile) for r in risk.midrank_percentile(scores).collect())
    assert got == [(-1, 10.0), (0, 50.0), (0, 50.0), (0, 50.0), (2, 90.0)]


def test_percentiles_average_fifty(spark):
    df = spark.range(880).select(F.lit("s").alias("segment"), ((F.col("id") * 7919) % 97 - 40.5).alias("prediction"))
    pct = risk.midrank_percentile(df)
    # unrounded percentiles average exactly 50; rounding moves the mean by < 0.005
    assert abs(pct.agg(F.avg("percentile")).first()[0] - 50) < 0.005


def test_snap_requests(spark):
    # made-up form submissions
    rows = [(1, "72.4", "49", "on", None, "ON"), (2, " 25 ", "105", None, "on", ""), (3, "-5", "5.1", None, None, None),
            (4, "-5.1", "50", None, None, None), (5, "1e2", "50", None, None, None), (6, "abc", "50", "on", None, None),
            (7, "104.99", "100", None, None, None), (8, "105", "50", None, None, None), (9, "NaN", "50", None, None, None)]
    df = spark.createDataFrame(rows, "request_id long, temperature string, humidity string, rain string, snow string, fog string")
    got = {r.request_id: (r.valid, r.temp, r.rain, r.snow, r.fog, r.humidity)
           for r in risk.snap_requests(df).collect()}
    assert got[1] == (True, 70, 1, 0, 0, 50)
    assert got[2] == (True, 20, 0, 1, 0, 100)
    assert got[3] == (True, 0, 0, 0, 0, 10)
    assert got[4] == (False, None, 0, 0, 0, None)
    assert got[5][0] is False and got[6][0] is False and got[9][0] is False
    assert got[7] == (True, 100, 0, 0, 0, 100)
    assert got[8] == (True, 100, 0, 0, 0, 50)   # 10.5 rounds half to even, to 10
