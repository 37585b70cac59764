"""Percentile ranks of scenario scores and the risk lookup for form requests.

The percentile table has one row per grid condition, a size fixed by the grid axes, so
answering requests is a broadcast join: request rows are never shuffled and a streaming
request table can be answered with the same plan.
"""

from pyspark.sql import DataFrame, Window, functions as F

from stormlens import presets
from stormlens.functions.numbers import bucket, plain_decimal
from stormlens.operators.joins import bounded_broadcast

COND = presets.CONDITION


def midrank_percentile(scores: DataFrame, by=("segment",), score="prediction") -> DataFrame:
    """Add ``score`` truncated toward zero (BIGINT) and its mid-rank percentile:
    round((below + 0.5 * equal) / N * 100, 2), halves to even, ``equal`` counting the row
    itself. Null scores get null percentiles."""
    s = F.col(score).cast("long")
    df = scores.withColumn("score", s)
    part = Window.partitionBy(*by)
    ranked = Window.partitionBy(*by).orderBy("score")
    same = Window.partitionBy(*by, "score")
    below = F.rank().over(ranked) - 1
    n = F.count(F.lit(1)).over(part)
    pct = F.bround((below + 0.5 * F.count(F.lit(1)).over(same)) / n * 100.0, 2)
    return df.withColumn("percentile", F.when(F.col("score").isNotNull(), pct))


def percentile_table(percentiles: DataFrame, segments=presets.SEGMENTS) -> DataFrame:
    """One row per grid condition with a ``<segment>_pct`` column per segment."""
    return percentiles.groupBy(*COND).agg(
        *[F.max(F.when(F.col("segment") == s, F.col("percentile"))).alias(f"{s}_pct") for s in segments])


def snap_requests(requests: DataFrame) -> DataFrame:
    """Snap each request onto the grid: readings rounded half-even to tens, flags 1 only
    for exactly 'on'; ``valid`` when temp is 0..100 and humidity 10..100 after snapping.
    Invalid requests keep their row with null temp and humidity."""
    t = bucket(plain_decimal("temperature"), "half_even", 10)
    h = bucket(plain_decimal("humidity"), "half_even", 10)
    valid = F.coalesce(t.between(0, 100) & h.between(10, 100), F.lit(False))
    flags = {f: F.coalesce((F.col(f) == "on").cast("int"), F.lit(0)) for f in presets.WEATHER_CODES}
    return requests.select(
        "request_id", valid.alias("valid"),
        F.when(valid, t).alias("temp"), *[v.alias(k) for k, v in flags.items()],
        F.when(valid, h).alias("humidity"))


def lookup_risk(snapped: DataFrame, table: DataFrame, segments=presets.SEGMENTS) -> DataFrame:
    """Give each snapped request the percentiles of its condition; invalid rows get nulls.
    ``table`` has one row per grid condition and is broadcast after a size check."""
    pct = [f"{s}_pct" for s in segments]
    joined = snapped.join(bounded_broadcast(table.select(*COND, *pct)), COND, "left")
    return joined.select("request_id", "valid", *COND, *pct)


def score_requests(snapped: DataFrame, prediction, segments=presets.SEGMENTS) -> DataFrame:
    """One row per (valid request, segment) with the segment model's prediction."""
    return (snapped.where(F.col("valid"))
            .withColumn("segment", F.explode(F.array(*[F.lit(s) for s in segments])))
            .select("request_id", "segment", prediction.alias("prediction")))
