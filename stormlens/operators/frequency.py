"""Incident counts per weather condition, per segment, per offence; exposure and rankings.

All inputs here are aggregates bounded by the value ranges of the condition (a few
thousand distinct conditions), so the global windows used for ranks and shares run on
small tables; no window ever runs over incident rows.
"""

from pyspark.sql import DataFrame, Window, functions as F

from stormlens import presets
from stormlens.functions.numbers import bucket

COND = presets.CONDITION


def segment_of_label(label_col="label", segments=presets.SEGMENT_LABELS):
    """Name of the named segment whose exact label this is, or null."""
    expr = None
    for name, label in segments.items():
        expr = (F.when(F.col(label_col) == label, F.lit(name)) if expr is None
                else expr.when(F.col(label_col) == label, F.lit(name)))
    return expr


def offence_condition_counts(slot_counts: DataFrame) -> DataFrame:
    """Incidents per (type, condition) from per-slot counts."""
    return slot_counts.groupBy("type", *COND).agg(F.sum("n").alias("n"))


def condition_frequency(counts: DataFrame) -> DataFrame:
    """Incidents per exact condition; conditions without incidents have no row."""
    return counts.groupBy(*COND).agg(F.sum("n").cast("long").alias("freq"))


def segment_frequency(segment_counts: DataFrame) -> DataFrame:
    """Incidents per (segment, condition): 'overall' plus the named segments.

    ``segment_counts`` holds counts by segment, null for offences without one. Each count is
    tagged with 'overall' and its own segment, exploded, and summed in one pass.
    """
    names = F.filter(F.array(F.lit("overall"), F.col("segment")), lambda x: x.isNotNull())
    return (segment_counts.select(F.explode(names).alias("segment"), *COND, "n")
            .groupBy("segment", *COND).agg(F.sum("n").cast("long").alias("freq")))


def condition_exposure(observations: DataFrame) -> DataFrame:
    """Observations per condition and their share of all complete observations."""
    obs = observations
    for c in COND:
        obs = obs.where(F.col(c).isNotNull())
    counted = obs.groupBy(*COND).agg(F.count(F.lit(1)).alias("observed"))
    total = F.sum("observed").over(Window.partitionBy())
    return counted.withColumn("share", F.col("observed") / total)


def exposure_rarity_ranking(exposure: DataFrame) -> DataFrame:
    """Conditions from rarest to most common; ties by the condition, positions 1..n."""
    w = Window.orderBy("share", *COND)
    return exposure.withColumn("pos", F.row_number().over(w).cast("int"))


def exposure_adjusted(freq: DataFrame, exposure: DataFrame, by=()) -> DataFrame:
    """freq / share truncated toward zero: the incidents a condition would bring had it held
    for the whole period. Ranked highest first; ties share a rank."""
    joined = freq.join(exposure, COND, "inner")
    adjusted = (F.col("freq") / F.col("share")).cast("long")
    w = Window.partitionBy(*by).orderBy(F.desc("adjusted"))
    return (joined.withColumn("adjusted", adjusted)
            .withColumn("rank", F.rank().over(w).cast("int")))


def condition_hourly_rate(seg_freq: DataFrame, exposure: DataFrame) -> DataFrame:
    """Incidents per observed hour, per (segment, condition)."""
    return (seg_freq.join(exposure.select(*COND, "observed"), COND, "inner")
            .withColumn("rate", F.col("freq") / F.col("observed"))
            .select("segment", *COND, "freq", "observed", "rate"))


def top_offences(type_counts: DataFrame) -> DataFrame:
    """Per condition, offence codes by incident count (numeric order), ties by smaller code."""
    w = Window.partitionBy(*COND).orderBy(F.desc("n"), "type")
    return (type_counts.select(*COND, "type", F.col("n").cast("long").alias("n"))
            .withColumn("pos", F.row_number().over(w).cast("int")))


def marginal_frequency(type_counts: DataFrame, variables=COND) -> DataFrame:
    """Incident totals by each single variable, for all offences (type null) and per type."""
    pairs = ", ".join(f"'{v}', {v}" for v in variables)
    long = type_counts.select("type", "n", F.expr(f"stack({len(variables)}, {pairs}) as (variable, value)"))
    return (long.groupingSets([["variable", "value", "type"], ["variable", "value"]],
                              "variable", "value", "type")
            .agg(F.sum("n").cast("long").alias("freq"))
            .select("variable", F.col("value").cast("int"), F.col("type").cast("int"), "freq"))


def binned_frequency(freq: DataFrame, col="temp", width=10, out="bin") -> DataFrame:
    """Sum frequencies into floor-rounded buckets of ``width``."""
    return freq.groupBy(bucket(col, "floor", width).alias(out)).agg(F.sum("freq").cast("long").alias("freq"))
