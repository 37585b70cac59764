"""Running incident counts per weather condition as complaints arrive.

Arriving complaints are cleaned, matched to a stored observation table (a stream-static
join; the observations are bounded by time) and counted in a stateful aggregation whose
state lives in the checkpoint, so a restart neither loses nor double counts.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from stormlens import presets
from stormlens.operators import align, complaints
from stormlens.streaming.complaints import clean_complaint_stream, read_complaint_stream
from stormlens.streaming.runner import latest_rows, update_changelog


def condition_count_stream(raw: DataFrame, dictionary: DataFrame, observations: DataFrame) -> DataFrame:
    incidents = complaints.filter_years(clean_complaint_stream(raw, dictionary))
    matched = align.attach_conditions(incidents, observations)
    return matched.groupBy(*presets.CONDITION).agg(F.count(F.lit(1)).alias("freq"))


def run_condition_counts(spark: SparkSession, source: str, dictionary_path: str, observations_path: str,
                         sink: str, checkpoint: str, files_per_batch: int = 1):
    dictionary = spark.read.parquet(dictionary_path).select("code", "label")
    observations = spark.read.parquet(observations_path)
    stream = condition_count_stream(read_complaint_stream(spark, source, files_per_batch), dictionary, observations)
    return update_changelog(stream, sink, checkpoint, presets.CONDITION)


def current_counts(spark: SparkSession, sink: str) -> DataFrame:
    return latest_rows(spark, sink, presets.CONDITION).select(*presets.CONDITION, F.col("freq").cast("long"))
