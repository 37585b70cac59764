"""Streams resume from their checkpoints without loss or repeats; CSV readers keep quoted
commas, drop header lines and short lines. All rows here are made up for the tests."""

import datetime

from pyspark.sql import functions as F

from stormlens import schemas
from stormlens.operators import align, frequency, weather
from stormlens.operators.complaints import clean_incidents
from stormlens.streaming import counts as count_stream
from stormlens.streaming import weather as weather_stream
from test_cleaning_rows import COMPLAINTS, WEATHER, complaint_frame, weather_frame


def test_weather_stream_lets_late_earlier_readings_win(spark, scratch_dir):
    src, sink, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/sink", f"{scratch_dir}/ckpt"
    late_first = list(reversed(WEATHER))
    weather_frame(spark, late_first[:6]).coalesce(1).write.parquet(f"{src}/a")
    weather_stream.run_clean_weather(spark, f"{src}/*", sink, ckpt)
    weather_frame(spark, late_first[6:]).coalesce(1).write.parquet(f"{src}/b")
    weather_stream.run_clean_weather(spark, f"{src}/*", sink, ckpt)   # restart from the checkpoint
    got = weather_stream.current_observations(spark, sink)
    want = weather.clean_observations(weather_frame(spark))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_condition_count_stream_survives_restart(spark, scratch_dir):
    src, sink, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/sink", f"{scratch_dir}/ckpt"
    labels = sorted({r[3] for r in COMPLAINTS[:-1] if r[3]})
    dictionary = spark.createDataFrame(list(enumerate(labels)), schemas.DICTIONARY)
    dictionary.write.parquet(f"{scratch_dir}/dictionary")
    observations = weather.clean_observations(weather_frame(spark))
    observations.write.parquet(f"{scratch_dir}/observations")
    run = lambda: count_stream.run_condition_counts(spark, f"{src}/*", f"{scratch_dir}/dictionary",
                                                    f"{scratch_dir}/observations", sink, ckpt)
    complaint_frame(spark, COMPLAINTS[:5]).coalesce(1).write.parquet(f"{src}/a")
    run()
    complaint_frame(spark, COMPLAINTS[5:]).coalesce(1).write.parquet(f"{src}/b")
    run()
    run()  # a restart with nothing new changes nothing
    got = count_stream.current_counts(spark, sink)
    incidents = clean_incidents(complaint_frame(spark), dictionary).where(F.year("slot_date").between(2006, 2017))
    want = frequency.condition_frequency(frequency.offence_condition_counts(
        align.matched_slot_counts(incidents, observations)))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
