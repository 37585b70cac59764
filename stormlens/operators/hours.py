"""Incidents per observed hour: matched comparisons, precinct rates and backtests.

An hour is a complete observation of the modelling years. There are about 8,800 a year, so the
tables here are bounded by time; incidents are counted per slot before they meet the hours.
"""

from pyspark.sql import DataFrame, Window, functions as F

from stormlens import presets
from stormlens.functions.numbers import bucket
from stormlens.operators import grid, regression, risk
from stormlens.operators.align import SLOT
from stormlens.operators.joins import bounded_broadcast

COND = presets.CONDITION


def hourly_incidents(hours: DataFrame, slot_counts: DataFrame, segments=presets.SEGMENTS) -> DataFrame:
    """``hours`` with one column of incidents per segment, 0 for an hour without any.

    ``slot_counts`` holds (slot, segment, n), segment being null for offences without one of
    their own; the first segment covers them all.
    """
    overall, *named = segments
    counts = slot_counts.groupBy(*SLOT).agg(
        F.sum("n").alias(overall), *[F.sum(F.when(F.col("segment") == s, F.col("n"))).alias(s) for s in named])
    return hours.join(counts, SLOT, "left").fillna(0, segments)


def by_segment(wide: DataFrame, segments=presets.SEGMENTS) -> DataFrame:
    """Turn the segments' columns into rows of (segment, incidents)."""
    pairs = F.explode(F.array(*[F.struct(F.lit(s).alias("segment"), F.col(s).cast("long").alias("incidents")) for s in segments]))
    return wide.withColumn("pair", pairs).drop(*segments).select("*", "pair.*").drop("pair")


def condition_totals(hourly: DataFrame, segments=presets.SEGMENTS) -> DataFrame:
    """Hours and incidents per (segment, condition), conditions without incidents included."""
    return by_segment(hourly.groupBy(*COND).agg(F.count("*").alias("hours"), *[F.sum(s).alias(s) for s in segments]), segments)


def reliable_rates(hourly: DataFrame, segments=presets.SEGMENTS) -> DataFrame:
    """Incidents per hour of each (segment, condition), shrunk towards the segment's mean rate.

    The shrinkage is that of a linear empirical Bayes estimate: the fewer hours a condition was
    seen and the more hours of one condition differ among themselves, the closer it comes to the
    mean. Where conditions differ no more than chance makes them, all get the mean.
    """
    def squares(segment: str):
        return F.sum(F.col(segment).cast("double") ** 2).alias(f"{segment}_squares")

    wide = hourly.groupBy(*COND).agg(F.count("*").alias("hours"), *[F.sum(s).alias(s) for s in segments], *map(squares, segments))
    rows = F.explode(F.array(*[F.struct(F.lit(s).alias("segment"), F.col(s).cast("long").alias("incidents"),
                                        F.col(f"{s}_squares").alias("squares")) for s in segments]))
    totals = wide.select(*COND, "hours", rows.alias("row")).select("row.*", *COND, "hours").withColumn("rate", F.col("incidents") / F.col("hours"))

    n, rate, mean = F.col("hours"), F.col("rate"), F.col("mean")
    segment = totals.groupBy("segment").agg(
        F.sum("hours").alias("all_hours"), F.count("*").alias("conditions"), (F.sum("incidents") / F.sum("hours")).alias("mean"),
        F.sum(F.col("squares") - F.col("incidents") * rate).alias("inside"), F.sum(n * n).alias("hours_squared"))
    spread = totals.join(F.broadcast(segment), "segment").withColumn("outside", n * (rate - mean) ** 2)
    segment = (spread.groupBy("segment", "mean", "all_hours", "conditions", "inside", "hours_squared").agg(F.sum("outside").alias("outside"))
               .withColumn("within", F.try_divide(F.col("inside"), F.col("all_hours") - F.col("conditions")))
               .withColumn("between", F.try_divide(F.col("outside") - (F.col("conditions") - 1) * F.col("within"),
                                                   F.col("all_hours") - F.col("hours_squared") / F.col("all_hours"))))
    shrunk = mean + (rate - mean) * n / (n + F.col("within") / F.col("between"))
    shrunk = F.when(F.col("between") > 0, F.greatest(F.least(rate, mean), F.least(F.greatest(rate, mean), shrunk))).otherwise(mean)
    order = Window.partitionBy("segment").orderBy(F.desc("reliable_rate"), *COND)
    return (totals.join(F.broadcast(segment.select("segment", "mean", "within", "between")), "segment")
            .select("segment", *COND, "hours", "incidents", "rate", shrunk.alias("reliable_rate"))
            .withColumn("position", F.row_number().over(order)))


def matched_effects(hourly: DataFrame, factors=tuple(presets.WEATHER_CODES), segments=presets.SEGMENTS) -> DataFrame:
    """Incidents in hours with a factor against what hours without it had in the same calendar
    month and time of day. One row per (segment, factor), also when nothing can be compared."""
    stratum = ["month", "slot_minute"]
    cells = (hourly.groupBy(F.month("slot_date").alias("month"), "slot_minute", *factors)
             .agg(F.count("*").alias("hours"), *[F.sum(s).alias(s) for s in segments]))
    present = F.explode(F.array(*[F.struct(F.lit(f).alias("factor"), (F.col(f) == 1).alias("present")) for f in factors]))
    cells = by_segment(cells, segments).withColumn("f", present).select("*", "f.*")

    def total(column: str, with_factor: bool):
        return F.coalesce(F.sum(F.when(F.col("present") == with_factor, F.col(column))), F.lit(0))

    strata = (cells.groupBy("segment", "factor", *stratum)
              .agg(total("hours", True).alias("hours"), total("incidents", True).alias("incidents"),
                   total("hours", False).alias("other_hours"), total("incidents", False).alias("other_incidents"))
              .where("hours > 0 AND other_hours > 0"))
    sums = strata.groupBy("segment", "factor").agg(
        F.sum("hours").alias("hours"), F.sum("incidents").alias("incidents"),
        F.sum(F.col("hours") * F.col("other_incidents") / F.col("other_hours")).alias("expected"))
    rows = hourly.sparkSession.createDataFrame([(s, f) for s in segments for f in factors], "segment string, factor string")
    return (rows.join(sums, ["segment", "factor"], "left").fillna(0, ["hours", "incidents", "expected"])
            .withColumn("ratio", F.try_divide("incidents", "expected")))


def precinct_weather_rates(hours: DataFrame, precinct_counts: DataFrame) -> DataFrame:
    """Incidents per hour of every precinct in every kind of weather, against its usual rate.

    ``precinct_counts`` holds (slot, precinct, n). Kinds of weather (ten-degree band and flags)
    are bounded by value ranges, so their list is attached to each precinct as one array.
    """
    weather = ["temp_band", *presets.WEATHER_CODES]
    banded = hours.select(*SLOT, bucket("temp", "floor").alias("temp_band"), *presets.WEATHER_CODES)
    kinds = banded.groupBy(*weather).agg(F.count("*").alias("hours")).collect()
    if not kinds:
        kinds_of = F.array().cast("array<struct<temp_band:int,rain:int,snow:int,fog:int,hours:bigint>>")
    else:
        kinds_of = F.array(*[F.struct(*[F.lit(k[c]).cast("int").alias(c) for c in weather], F.lit(k["hours"]).cast("long").alias("hours"))
                             for k in kinds])
    all_hours = sum(k["hours"] for k in kinds)
    found = (precinct_counts.join(bounded_broadcast(banded), SLOT).groupBy("precinct", *weather)
             .agg(F.sum("n").alias("incidents")))
    usual = found.groupBy("precinct").agg((F.sum("incidents") / F.lit(all_hours)).alias("usual_rate"))
    rows = usual.select("precinct", "usual_rate", F.explode(kinds_of).alias("kind")).select("precinct", "usual_rate", "kind.*")
    return (rows.join(found, ["precinct", *weather], "left").fillna(0, ["incidents"])
            .withColumn("rate", F.col("incidents") / F.col("hours"))
            .select("precinct", *weather, "hours", "incidents", "rate", "usual_rate",
                    (F.col("rate") / F.col("usual_rate")).alias("lift")))


def yearly_percentiles(hourly: DataFrame, years=presets.YEAR_RANGE, segments=presets.SEGMENTS) -> DataFrame:
    """Percentiles of the scenario grid for each year after the first, under count models that
    know only the incidents of the years before: (segment, year, condition, percentile).

    All models come from one grouped aggregation. A score within 1e-6 of an integer counts as
    that integer, so rounding noise can't move it below.
    """
    first, last = years
    counts = by_segment(hourly.groupBy(F.year("slot_date").alias("past"), *COND).agg(*[F.sum(s).alias(s) for s in segments]), segments)
    training = (counts.where((F.col("incidents") > 0) & (F.col("past") < last))
                .withColumn("year", F.explode(F.sequence(F.col("past") + 1, F.lit(last))))
                .groupBy("segment", "year", *COND).agg(F.sum("incidents").alias("freq")))
    model = regression.fit_least_squares(regression.with_squares(training), presets.LINEAR_FEATURES, "freq", ["segment", "year"])
    scenarios = (regression.with_squares(grid.scenario_grid(hourly.sparkSession))
                 .withColumn("segment", F.explode(F.array(*map(F.lit, segments))))
                 .withColumn("year", F.explode(F.sequence(F.lit(first + 1), F.lit(last)))))
    score = model.prediction()
    scores = scenarios.select("segment", "year", *COND, score.alias("raw")).withColumn(
        "prediction", F.when(F.abs(F.col("raw") - F.rint("raw")) <= 1e-6, F.rint("raw")).otherwise(F.col("raw")))
    return risk.midrank_percentile(scores, ["segment", "year"], "prediction").select("segment", "year", *COND, "percentile")


def backtest(hourly: DataFrame, percentiles: DataFrame, segments=presets.SEGMENTS) -> DataFrame:
    """Incidents per hour by quarter of the percentile that was foretold for the hour's weather.

    ``percentiles`` holds (segment, year, condition, percentile) on the scenario grid; the band is
    null for weather off the grid or without a score.
    """
    snapped = hourly.withColumns({"year": F.year("slot_date"), "temp": bucket("temp", "half_even"), "humidity": bucket("humidity", "half_even")})
    totals = by_segment(snapped.groupBy("year", *COND).agg(F.count("*").alias("hours"), *[F.sum(s).alias(s) for s in segments]), segments)
    tested = totals.join(percentiles.select("year").distinct(), "year", "left_semi")
    band = (F.floor(F.col("percentile") / 25) * 25).cast("int")
    return (tested.join(percentiles, ["segment", "year", *COND], "left")
            .groupBy("segment", "year", band.alias("band")).agg(F.sum("hours").alias("hours"), F.sum("incidents").alias("incidents"))
            .withColumn("rate", F.col("incidents") / F.col("hours")))
