"""Draw the documents that look most like a target collection, by importance resampling."""

from collections.abc import Iterator
import math
import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from stormlens.llm.word_hashes import texts
from stormlens.session import stored

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
DIGITS = 8  # binary digits of a threshold that one count job settles
LAST_ID = (1 << 63) - 1


def word_runs(text: bytes) -> tuple[int, np.ndarray]:
    """The number of words and the bucket of every run of one to three words, A-Z read as a-z."""
    words = WORD.findall(text.lower())
    following = [b" " + word for word in words[1:]]
    # A checksum goes on from the one of the run before, so no run is ever put together.
    ones = list(map(crc32, words))
    twos = list(map(crc32, following, ones))
    threes = list(map(crc32, following[1:], twos))
    return len(words), np.array(ones + twos + threes, np.int64) % BUCKETS


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many word runs of ``docs`` (text) fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in texts(batch.column("text")):
                total += np.bincount(word_runs(text)[1], minlength=BUCKETS)
        yield pa.record_batch([np.flatnonzero(total), total[total > 0]], ["bucket", "n"])

    found = np.zeros(BUCKETS, np.int64)
    for row in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[row.bucket] = row.n
    return found


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of log likelihood that one run in each bucket adds for the target."""
    ratio = (target + 1.0) * (source.sum() + BUCKETS) / ((source + 1.0) * (target.sum() + BUCKETS))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def weights(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) for every row of ``docs`` (doc_id, text)."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in texts(batch.column("text")):
                words, runs = word_runs(text)
                rows.append((words, len(runs), int(gain[runs].sum())))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_features", "weight"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long"))


def noise(seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by seed and doc_id: the highest noisy weights are a draw
    without replacement in proportion to the weights."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def threshold(rows: DataFrame, column: str, wanted: int, largest: bool) -> tuple[int, int]:
    """The value of a whole-numbered column at which ``wanted`` rows are reached, counted from the
    largest or the smallest, and how many rows with just this value are among them.

    The range that holds the value is halved by counting, eight halvings a job.
    """
    ends = rows.agg(F.min(column), F.max(column)).first()
    digits = max(end.bit_length() for end in ends) + 1
    while True:
        digits = max(0, digits - DIGITS)
        part = F.shiftright(column, digits)
        counts = {r.part: r["count"] for r in rows.groupBy(part.alias("part")).count().collect()}
        for value in sorted(counts, reverse=largest):
            if counts[value] >= wanted:
                break
            wanted -= counts[value]
        if not digits:
            return value, wanted
        rows = rows.where(part == value)


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
              seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents by their likeness to the texts of ``target``.

    Returns doc_id, n_features, weight, score and rank for every row of ``docs`` (doc_id, text);
    rank is null for documents not drawn. A document's weight is the log likelihood ratio of its
    runs of one to three words between target and documents; the score adds noise to it. Only
    documents of ``least_words`` words can be drawn. Ties go to the smaller doc_id, a missing one
    last; of rows equal in both any may be drawn. A null text has no words and weighs 0. An empty
    target favours no document but for the rarity of its words. Other columns are left out.
    """
    gain = gains(bucket_counts(docs), bucket_counts(target))
    scored = stored(weights(docs, gain).select("*", (F.col("weight") + noise(seed)).alias("score"),
                                               F.coalesce("doc_id", F.lit(LAST_ID)).alias("tie")), "scores")
    eligible = scored.where(F.col("n_words") >= least_words)
    wanted = eligible.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    score, tied = threshold(eligible, "score", wanted, largest=True)
    tie, _ = threshold(eligible.where(F.col("score") == score), "tie", tied, largest=False)
    drawn = (F.col("n_words") >= least_words) & ((F.col("score") > score) | ((F.col("score") == score) & (F.col("tie") <= tie)))

    # Sorted ranges: a row's rank is its place in its range after all rows of the ranges before.
    placed = stored(scored.where(drawn).repartitionByRange(F.desc("score"), "tie").sortWithinPartitions(F.desc("score"), "tie")
                    .select(*columns, F.monotonically_increasing_id().alias("place")), "drawn")
    placed = placed.select(*columns, F.shiftright("place", 33).alias("range"), F.col("place").bitwiseAND(F.lit((1 << 33) - 1)).alias("place"))
    before = placed.groupBy("range").count().select("range", F.coalesce(
        F.sum("count").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    rank = F.col("before") + F.col("place") + 1
    ranked = placed.join(F.broadcast(before), "range").select(*columns, F.when(rank <= wanted, rank).alias("rank"))
    return scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")).union(ranked)


def document_draw(spark: SparkSession, folder: str) -> DataFrame:
    """The twentieth of all documents that is drawn for its likeness to the benchmark texts."""
    return resampled(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
