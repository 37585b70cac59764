"""Approximate aggregates: quantile sketches and distinct-count sketches.

Both merge partial sketches per group, so no group's values are ever collected in one
place: a hot condition or a label holding a third of all rows costs one sketch.
"""

from pyspark.sql import DataFrame, functions as F

from stormlens import presets

COND = presets.CONDITION


def slot_total_quartiles(slot_counts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per condition: the number of matched slots and approximate quartiles of the slots'
    incident totals (rank error about 1/accuracy of the slot count)."""
    per_slot = slot_counts.groupBy("slot_date", "slot_minute", *COND).agg(F.sum("n").alias("total"))
    q = F.percentile_approx("total", [0.25, 0.5, 0.75], accuracy)
    return (per_slot.groupBy(*COND).agg(F.count(F.lit(1)).alias("slots"), q.alias("q"))
            .select(*COND, "slots", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(["q25", "q50", "q75"])]))


def distinct_days(incidents: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per label: exact incident count and an approximate count of distinct days
    (HyperLogLog++, relative standard deviation ``rsd``), capped by the incident count."""
    per_label = incidents.groupBy("label").agg(F.count(F.lit(1)).alias("incidents"),
                                               F.approx_count_distinct("slot_date", rsd).alias("days"))
    return (per_label
            .select("label", F.col("incidents").cast("long"),
                    F.least(F.col("days"), F.col("incidents")).cast("long").alias("days")))
