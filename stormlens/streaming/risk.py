"""Answering risk requests as they arrive, from a stored percentile table."""

from pyspark.sql import DataFrame, SparkSession

from stormlens import schemas
from stormlens.operators import risk
from stormlens.streaming.runner import append_to_parquet


def read_request_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(schemas.RISK_REQUESTS)
            .option("maxFilesPerTrigger", files_per_batch).parquet(source))


def run_risk_lookup(spark: SparkSession, source: str, table_path: str, sink: str, checkpoint: str,
                    files_per_batch: int = 1):
    """Append one answer per arriving request; the file sink answers each request once,
    also across restarts."""
    table = spark.read.parquet(table_path)
    answers = risk.lookup_risk(risk.snap_requests(read_request_stream(spark, source, files_per_batch)), table)
    return append_to_parquet(answers, sink, checkpoint)


def read_answers(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink)
