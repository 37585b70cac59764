"""Turn the raw documents into a training corpus, stage by stage.

Every stage takes (session, documents, folder of the tables) and returns documents. Stages are
written to the shared checkpoint folder before the next one reads them, so a lost executor
costs tasks of one stage only.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stormlens.llm.decontamination import without_benchmark
from stormlens.llm.language import in_a_language
from stormlens.llm.mixing import mixed
from stormlens.llm.near_dedup import without_near_duplicates
from stormlens.llm.sharding import with_shard
from stormlens.session import stored


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language: without text or without a letter."""
    return in_a_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return without_near_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item, also with changed numbers or names."""
    return without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents less than once, once or repeatedly, to reach its target."""
    return mixed(docs)


def place_on_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard of each document."""
    return with_shard(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark),
    ("mix", mix_sources),
    ("shards", place_on_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"stage-{name}")
    return docs
