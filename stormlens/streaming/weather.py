"""One reading per hourly slot from a live weather feed.

The per-slot choice is a streaming aggregation: the state holds, per slot, the smallest
(reading time, tie-break fields) seen so far, so a late reading that is earlier replaces
the slot's reading whenever it arrives. Lateness is unbounded by design, so there is no
watermark; the state grows with the number of slots (about 8,800 a year per station).
"""

from pyspark.sql import DataFrame, SparkSession

from stormlens import schemas
from stormlens.operators import weather
from stormlens.streaming.runner import latest_rows, update_changelog

SLOT = ["slot_date", "slot_minute"]


def read_weather_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(schemas.WEATHER_FEED)
            .option("maxFilesPerTrigger", files_per_batch).parquet(source))


def slot_readings_stream(raw: DataFrame, strict=False, rollover=False) -> DataFrame:
    return weather.one_per_slot(weather.usable_readings(raw, strict=strict, rollover=rollover))


def run_clean_weather(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int = 1):
    stream = slot_readings_stream(read_weather_stream(spark, source, files_per_batch))
    return update_changelog(stream, sink, checkpoint, SLOT)


def current_observations(spark: SparkSession, sink: str) -> DataFrame:
    return latest_rows(spark, sink, SLOT)
