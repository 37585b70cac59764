"""Cleaning the hourly weather feed into one observation per hourly slot.

The weather table is bounded by time (one station reports about 24 readings a day),
so its one shuffle, the per-slot choice, stays small whatever the incident volume.
"""

from pyspark.sql import DataFrame, functions as F

from stormlens import presets
from stormlens.functions.codes import weather_flag
from stormlens.functions.numbers import integer_text, is_integer_text
from stormlens.functions.timeparse import READING_TIME, matches, reading_time, roll_over_midnight, slot_minute
from stormlens.sources.feeds import drop_weather_headers

_TIE_BREAK = ["report_type", "dry_bulb_temp", "relative_humidity", "present_weather"]


def flagged_reading(temp_col="dry_bulb_temp", humidity_col="relative_humidity"):
    """True when a reading carries a marker: temperature null, empty or with 's';
    humidity null, empty or with '*'."""
    t, h = F.col(temp_col), F.col(humidity_col)
    bad_t = t.isNull() | (t == "") | t.contains(presets.TEMP_MARKER)
    bad_h = h.isNull() | (h == "") | h.contains(presets.HUMIDITY_MARKER)
    return bad_t | bad_h


def drop_flagged_readings(df: DataFrame, strict: bool = False) -> DataFrame:
    """Drop readings that carry a marker; ``strict`` also requires integer temperature and
    humidity, so a reading like '*' or '55s' can never represent its slot."""
    kept = df.where(~flagged_reading())
    if strict:
        kept = kept.where(is_integer_text("dry_bulb_temp") & is_integer_text("relative_humidity"))
    return kept


def with_reading_slots(df: DataFrame, time_col="obs_time", rollover=False, checked=False) -> DataFrame:
    """Add slot_date, slot_minute and the orderable reading time ``obs_ts``."""
    t = reading_time(time_col, checked)
    df = df.withColumns({"slot_date": t["date"],
                         "slot_minute": slot_minute(t["hour"], t["minute"], presets.SLOT_MINUTES),
                         "obs_ts": t["ts"]})
    if rollover:
        date, minute = roll_over_midnight("slot_date", "slot_minute")
        df = df.withColumns({"slot_date": date, "slot_minute": minute})
    return df


def with_condition(df: DataFrame, present_weather="present_weather") -> DataFrame:
    """Add temp, humidity (integers or null) and the rain, snow, fog flags."""
    cols = {"temp": integer_text("dry_bulb_temp"), "humidity": integer_text("relative_humidity")}
    for flag, code in presets.WEATHER_CODES.items():
        cols[flag] = weather_flag(present_weather, code)
    return df.withColumns(cols)


def reading_slots(raw: DataFrame) -> DataFrame:
    """Every raw reading (header copies excluded) with its slot, flags and marker state."""
    df = with_reading_slots(drop_weather_headers(raw))
    flags = {flag: weather_flag("present_weather", code) for flag, code in presets.WEATHER_CODES.items()}
    return df.select(
        "station", "obs_time", "slot_date", "slot_minute",
        F.col("dry_bulb_temp").alias("temp_text"), F.col("relative_humidity").alias("humidity_text"),
        *[v.alias(k) for k, v in flags.items()],
        flagged_reading().alias("flagged"))


def present_weather_flags(raw: DataFrame) -> DataFrame:
    """One row per distinct present-weather text (null included) with its flags and readings."""
    counted = drop_weather_headers(raw).groupBy("present_weather").agg(F.count(F.lit(1)).alias("readings"))
    flags = [weather_flag("present_weather", code).alias(flag) for flag, code in presets.WEATHER_CODES.items()]
    return counted.select("present_weather", *flags, "readings")


def one_per_slot(readings: DataFrame, keys=("slot_date", "slot_minute")) -> DataFrame:
    """Keep the earliest reading of each slot; ties go to the smallest
    (report_type, dry_bulb_temp, relative_humidity, present_weather), nulls first."""
    best = F.min(F.struct("obs_ts", *_TIE_BREAK, *presets.CONDITION)).alias("best")
    return (readings.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"best.{c}").alias(c) for c in presets.CONDITION]))


def one_per_time(readings: DataFrame) -> DataFrame:
    """Of readings made at the same time, the first by the tie rule of ``one_per_slot``."""
    return one_per_slot(readings, keys=("obs_ts",))


def usable_readings(raw: DataFrame, strict=False, rollover=False) -> DataFrame:
    """Readings that may represent their slot: no header, no marker, a valid time.
    ``strict`` also requires integer temperature and humidity."""
    df = drop_flagged_readings(drop_weather_headers(raw), strict).where(matches("obs_time", READING_TIME))
    df = with_reading_slots(df, rollover=rollover, checked=True).where(F.col("slot_date").isNotNull())
    return with_condition(df).select("slot_date", "slot_minute", "obs_ts", *_TIE_BREAK, *presets.CONDITION)


def clean_observations(raw: DataFrame, strict=False, rollover=False) -> DataFrame:
    """One clean observation per hourly slot.

    By default a reading such as '*' passes the marker rule, can win its slot and
    then has a null temperature, and 23:30-23:59 is slot 1440 of the same day.
    ``strict`` requires numeric readings before the choice; ``rollover`` moves slot 1440
    to minute 0 of the next day.
    """
    chosen = one_per_slot(usable_readings(raw, strict=strict, rollover=rollover))
    return chosen.select("slot_date", "slot_minute", *presets.CONDITION)


def complete_cases(df: DataFrame, cols) -> DataFrame:
    """Rows with no null among ``cols`` (failed conversions, unmatched joins)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def complete_conditions(observations: DataFrame) -> DataFrame:
    """Observations whose condition has no null value."""
    return complete_cases(observations, presets.CONDITION)
