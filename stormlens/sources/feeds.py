"""Readers of the three raw feeds stored as Parquet, with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from stormlens import presets, schemas


def read_weather_feed(spark: SparkSession, path: str) -> DataFrame:
    """Raw weather readings, every column a nullable string, header copies included."""
    return spark.read.schema(schemas.WEATHER_FEED).parquet(path)


def read_complaint_feed(spark: SparkSession, path: str) -> DataFrame:
    """Raw complaint lines, every column a nullable string, header copies included."""
    return spark.read.schema(schemas.COMPLAINT_FEED).parquet(path)


def read_risk_requests(spark: SparkSession, path: str) -> DataFrame:
    """Submissions of the risk lookup form."""
    return spark.read.schema(schemas.RISK_REQUESTS).parquet(path)


def is_weather_header(df: DataFrame):
    """Header copies hold the column names as values."""
    return F.col("station") == F.lit(presets.WEATHER_HEADER_STATION)


def is_complaint_header(df: DataFrame = None):
    return F.coalesce(F.col("cmplnt_fr_dt") == F.lit(presets.COMPLAINT_HEADER_DATE), F.lit(False))


def drop_weather_headers(df: DataFrame) -> DataFrame:
    return df.where(~is_weather_header(df))


def drop_complaint_headers(df: DataFrame) -> DataFrame:
    return df.where(~is_complaint_header(df))


class FeedPaths:
    """Locations of the feeds in a folder holding ``<name>.parquet`` tables."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @property
    def weather(self) -> str:
        return self.table("weather_feed")

    @property
    def complaints(self) -> str:
        return self.table("complaint_feed")

    @property
    def requests(self) -> str:
        return self.table("risk_requests")
