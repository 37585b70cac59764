"""Saving fitted models: MLlib models and least-squares coefficient tables."""

from pyspark.sql import DataFrame, SparkSession


def save_model(model, path: str) -> None:
    """Save an MLlib model or pipeline model, replacing what is there."""
    model.write().overwrite().save(path)


def save_coefficients(coefficients: DataFrame, path: str) -> None:
    """Store a (segment, term, estimate) table, one directory per segment."""
    coefficients.write.mode("overwrite").partitionBy("segment").parquet(path)


def load_coefficients(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("segment", "term", "estimate")
