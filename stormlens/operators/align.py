"""Aligning incidents with the weather observed in their hourly slot.

Observations are bounded by time (about 8,800 slots a year for one station), incidents
grow with the feed. Row-level enrichment therefore broadcasts the observations when their
checked size allows; every count is aggregated per (slot, type) *before* the join, so the
join input is bounded by slots x offence codes instead of by incidents.
"""

from pyspark.sql import DataFrame, Window, functions as F

from stormlens import presets
from stormlens.operators.joins import bounded_broadcast
from stormlens.operators.weather import complete_conditions

SLOT = ["slot_date", "slot_minute"]


def attach_conditions(incidents: DataFrame, observations: DataFrame,
                      limit: int = presets.BROADCAST_ROW_LIMIT) -> DataFrame:
    """Inner equi-join on the slot; incidents whose slot has no complete observation drop.

    Observations hold one row per slot, so the join never adds rows.
    """
    obs = bounded_broadcast(complete_conditions(observations), limit)
    return incidents.join(obs, SLOT, "inner")


def enriched_incidents(incidents: DataFrame, observations: DataFrame) -> DataFrame:
    """Clean incidents (with label) joined to their slot's condition."""
    return attach_conditions(incidents, observations).select(
        *SLOT, "type", "label", *presets.CONDITION)


def slot_counts(incidents: DataFrame, by: str = "type") -> DataFrame:
    """Incidents per slot and ``by``: the pre-aggregate every count is built from."""
    return incidents.groupBy(*SLOT, by).agg(F.count(F.lit(1)).alias("n"))


def matched_slot_counts(incidents: DataFrame, observations: DataFrame, by: str = "type") -> DataFrame:
    """Incidents per slot and ``by`` with the slot's condition; only matched slots."""
    counts = slot_counts(incidents, by)
    return attach_conditions(counts, observations).select(*SLOT, by, *presets.CONDITION, "n")


def join_coverage(incidents: DataFrame, observations: DataFrame) -> DataFrame:
    """Per slot year: clean incidents, those matched to a complete observation, and the share."""
    per_slot = incidents.groupBy(*SLOT).agg(F.count(F.lit(1)).alias("n"))
    obs = bounded_broadcast(complete_conditions(observations).select(*SLOT, F.lit(True).alias("hit")))
    joined = per_slot.join(obs, SLOT, "left")
    return (joined.groupBy(F.year("slot_date").alias("year"))
            .agg(F.sum("n").alias("incidents"),
                 F.sum(F.when(F.col("hit"), F.col("n")).otherwise(F.lit(0))).alias("matched"))
            .withColumn("share", F.col("matched") / F.col("incidents"))
            .select(F.col("year").cast("int"), F.col("incidents").cast("long"),
                    F.col("matched").cast("long"), "share"))


def _seconds(ts):
    """Wall-clock seconds since 1970 of a timestamp without zone."""
    return F.datediff(F.col(ts).cast("date"), F.lit("1970-01-01")).cast("long") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def latest_reading(incidents: DataFrame, readings: DataFrame, within_minutes: int = presets.ASOF_MINUTES,
                   limit: int = presets.BROADCAST_ROW_LIMIT) -> DataFrame:
    """Every incident (with ``started``) and the last reading (``obs_ts`` and condition) made at or
    before it, ``within_minutes`` at the most. Incidents without one stay, with nulls.

    ``readings`` holds one row per time. Each reading is listed under every hour in which it can
    be the latest, with the time of the next one. So an incident meets only readings of its own
    hour, at most one of which fits: an equality join in which no incident is moved or sorted.
    """
    reading = readings.withColumn("from", _seconds("obs_ts"))
    last_hour = F.floor((F.col("from") + within_minutes * 60) / 3600)
    listed = reading.withColumn("hour", F.explode(F.sequence(F.floor(F.col("from") / 3600), last_hour)))
    following = F.lead("from").over(Window.partitionBy("hour").orderBy("from"))
    listed = listed.withColumn("until", F.least(F.coalesce(following - 1, F.lit(2 ** 62)), F.col("from") + within_minutes * 60))
    at = F.col("at")
    found = (incidents.withColumn("at", _seconds("started")).withColumn("hour", F.floor(at / 3600)).alias("i")
             .join(bounded_broadcast(listed, limit).alias("r"),
                   (F.col("i.hour") == F.col("r.hour")) & at.between(F.col("r.from"), F.col("r.until")), "left"))
    return found.select("i.*", F.col("obs_ts").alias("observed"), F.floor((at - F.col("from")) / 60).cast("int").alias("age_minutes"),
                        *presets.CONDITION).drop("at", "hour")


def asof_coverage(matched: DataFrame, slot_coverage: DataFrame) -> DataFrame:
    """Per year, incidents with a reading in their slot and with a latest reading.

    ``matched`` comes from ``latest_reading``, ``slot_coverage`` from ``join_coverage``.
    """
    latest = matched.groupBy(F.year("started").alias("year")).agg(F.count("observed").alias("latest_matched"))
    return slot_coverage.join(latest, "year", "left").select(
        "year", "incidents", "matched", F.coalesce("latest_matched", F.lit(0)).alias("latest_matched"),
        "share", (F.coalesce("latest_matched", F.lit(0)) / F.col("incidents")).alias("latest_share"))
