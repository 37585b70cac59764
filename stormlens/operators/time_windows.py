"""Incidents whose time is known only as a window, shared over the hours it covers."""

import datetime

from pyspark.sql import Column, DataFrame, Window, functions as F

from stormlens import presets
from stormlens.functions.timeparse import complaint_date, complaint_time, slot_minute

SHARE = "decimal(19,18)"  # exact sums: what a window adds at its start leaves in full at its end


def slot_number(date, minute) -> Column:
    """Hours since 1970; minute 1440 is the first slot of the next day."""
    return F.datediff(date, F.lit(datetime.date(1970, 1, 1))) * 24 + (F.col(minute) if isinstance(minute, str) else minute) / 60


def incident_windows(incidents: DataFrame) -> DataFrame:
    """Incidents per (first_slot, last_slot), from clean incidents with their raw end.

    An end that is missing, invalid or before the start counts as the start.
    """
    end = complaint_time("cmplnt_to_tm")
    last = slot_number(complaint_date("cmplnt_to_dt"), slot_minute(end["hour"], end["minute"], presets.SLOT_MINUTES))
    slots = incidents.select(slot_number("slot_date", "slot_minute").cast("int").alias("first_slot"), last.cast("int").alias("end_slot"))
    return (slots.groupBy("first_slot", F.greatest("first_slot", "end_slot").alias("last_slot"))
            .agg(F.count("*").alias("n")))


def window_weighted_frequency(windows: DataFrame, observations: DataFrame, years=presets.YEAR_RANGE) -> DataFrame:
    """Per condition, the sum of the shares that incidents give to its hours.

    A window over k slots gives each of them 1/k. It is never spelled out slot by slot: its share
    enters a running sum at its first slot and leaves it after its last. That sum runs over the
    hours of ``years`` only, a number that doesn't grow with the incidents. Shares in hours
    without an observation are lost.
    """
    lo, hi = ((datetime.date(y, 1, 1) - datetime.date(1970, 1, 1)).days * 24 for y in (years[0], years[1] + 1))
    length = F.col("last_slot") - F.col("first_slot") + 1
    share = F.col("n").cast("decimal(15,0)") * (F.lit(1.0) / length).cast(SHARE)
    # Windows outside the years are cut to nothing, not filtered out: Spark would move a filter below
    # the count of incidents per window and there parse every incident's times again, many times over.
    enters, leaves = (F.greatest(F.lit(lo), F.least(F.lit(hi), slot)) for slot in (F.col("first_slot"), F.col("last_slot") + 1))
    inside = windows.select(enters.alias("enters"), leaves.alias("leaves"), share.alias("share"),
                            F.when((length == 1) & (enters < leaves), F.col("n")).otherwise(0).alias("certain"))
    changes = inside.select(F.explode(F.array(
        F.struct(F.col("enters").alias("slot"), F.col("share").alias("change"), "certain"),
        F.struct(F.col("leaves").alias("slot"), (-F.col("share")).alias("change"), F.lit(0).cast("long").alias("certain")))).alias("c")).select("c.*")
    changes = changes.groupBy("slot").agg(F.sum("change").alias("change"), F.sum("certain").alias("certain"))
    hours = observations.select(slot_number("slot_date", "slot_minute").cast("int").alias("slot"), F.struct(*presets.CONDITION).alias("condition"))
    running = Window.orderBy("slot")
    weighed = (hours.where((F.col("slot") >= lo) & (F.col("slot") < hi)).join(changes, "slot", "full")
               .withColumn("weight", F.sum("change").over(running)))
    return (weighed.where("condition IS NOT NULL AND weight > 0").groupBy("condition")
            .agg(F.sum("weight").cast("double").alias("weight"), F.coalesce(F.sum("certain"), F.lit(0)).alias("certain"))
            .select("condition.*", "weight", "certain"))
