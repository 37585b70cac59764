"""Near-duplicate texts: MinHash bands, sequential Bayesian pruning, exact confirmation."""

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from stormlens.llm.components import connected_components
from stormlens.llm.word_hashes import mixed, sequences, texts, word_hashes
from stormlens.session import stored

BANDS = 40
ROWS = 6  # a pair at similarity 0.8 shares no band once in 190,000 times
BATCH = 24  # signature values compared at once
MISS = 1e-6  # posterior chance of similarity at which a candidate is dropped
BLOCK_SHINGLES = 1_000_000  # expected shingles that a task holds of each of two blocks

_MULTIPLIERS = np.random.default_rng(11).integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * 2 + 1


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """The sorted distinct hashes of a text's runs of ``words`` words."""
    return np.unique(sequences(word_hashes(text), words))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    low = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(short), 2048):
        np.minimum(low, (short[k:k + 2048, None] * _MULTIPLIERS).min(axis=0), out=low)
    return low


def _band_keys(values: np.ndarray) -> np.ndarray:
    key = np.arange(BANDS, dtype=np.uint64)
    for column in values.reshape(BANDS, ROWS).T.astype(np.uint64):
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key.view(np.int64)


@lru_cache
def fewest_matches(similarity: float) -> tuple[int, ...]:
    """For 1, 2, ... compared batches: the fewest equal values with which a pair stays.

    With a uniform prior, the posterior chance that a pair with m of n equal values reaches
    ``similarity`` is that of at most m successes in n + 1 draws at that rate.
    """
    def fewest(n: int) -> int:
        chance = 0.0
        for m in range(n + 1):
            chance += comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
            if chance >= MISS:
                return m
        return n

    return tuple(fewest(n) for n in range(BATCH, BANDS * ROWS + 1, BATCH))


def confirmed_links(sets: list[np.ndarray], blocks: np.ndarray, similarity: float) -> Iterator[tuple[int, int]]:
    """Links that connect all texts with a chain of similar ones, each confirmed on full sets.

    Compares texts of different blocks, or all if there is one block. Texts already connected
    are not compared again, so a large group of copies costs one exact comparison per text.
    """
    signatures = np.array([signature(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    group = np.arange(len(sets))
    across = blocks.min() != blocks.max()
    for x in range(len(sets)):
        others = x + 1 + np.flatnonzero(group[x + 1:] != group[x])
        others = others[np.minimum(sizes[others], sizes[x]) >= similarity * np.maximum(sizes[others], sizes[x]) - 1e-6]
        if across:
            others = others[blocks[others] != blocks[x]]
        equal = np.zeros(len(others), int)
        for k, fewest in enumerate(fewest_matches(similarity)):
            part = slice(k * BATCH, (k + 1) * BATCH)
            equal += (signatures[others, part] == signatures[x, part]).sum(axis=1)
            others, equal = others[equal >= fewest], equal[equal >= fewest]
        for y in others[np.argsort(-equal, kind="stable")]:
            if group[y] != group[x]:
                common = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                if 100 * common >= round(100 * similarity) * (sizes[x] + sizes[y] - common):
                    group[group == group[y]] = group[x]
                    yield x, int(y)


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group rows of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Two texts are linked if the Jaccard similarity of their sets of ``words``-word shingles
    (A-Z as a-z) reaches ``similarity``. component_id is the smallest id reachable over links;
    that document is kept.

    1. One pass turns each text into a set digest and band keys. Texts with equal sets become
       one class, however many there are.
    2. Classes that share a band are tied to the smallest id in it; the connected components of
       these ties hold every possible link.
    3. The texts of each such neighbourhood meet once. Batches of signature values drop pairs
       that are most likely dissimilar; survivors are compared on their full sets. Large
       neighbourhoods are cut into blocks of bounded size that meet two at a time.

    A text with fewer words is one shingle; an empty or null text has none and no links. Rows
    that repeat an id are one document with the links of all of them. Rows without an id are
    kept and linked to nothing. An empty table gives an empty result.
    """
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, bands = [], [], []
            for text in texts(batch.column("text")):
                shingles = shingle_set(text, words)
                sizes.append(len(shingles))
                digests.append(blake2b(shingles.tobytes(), digest_size=16).digest())
                bands.append(_band_keys(signature(shingles)))
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                                   pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "bands"])

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_pylist()
        sets = [shingle_set(t, words) for chunk in table["text"].chunks for t in texts(chunk)]
        links = [(ids[x], ids[y]) for x, y in confirmed_links(sets, table["block"].to_numpy(), similarity)]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(rows.mapInArrow(sketch, "doc_id long, n_shingles long, digest binary, bands array<long>"), "sketches")
    linkable = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = stored(linkable.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.any_value("n_shingles").alias("n_shingles"),
                                                    F.any_value("bands").alias("bands")), "classes")

    banded = classes.select("first_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("first_id").alias("centre"), F.max("first_id").alias("last")).where("centre < last")
    ties = banded.join(shared, "band").select(F.col("first_id").alias("a"), F.col("centre").alias("b"))
    near = connected_components(ties).withColumnsRenamed({"node": "doc_id", "component": "neighbourhood"})
    near = near.join(classes.groupBy(F.col("first_id").alias("doc_id")).agg(F.sum("n_shingles").alias("n_shingles")), "doc_id")
    totals = near.groupBy("neighbourhood").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    block, other = F.col("block"), F.col("other")
    placed = (near.join(totals, "neighbourhood")
              .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("doc_id", "neighbourhood", "block", F.least(block, other).alias("low"), F.greatest(block, other).alias("high")))
    links = rows.join(placed, "doc_id").groupBy("neighbourhood", "low", "high").applyInArrow(compare, "a long, b long")

    repeated = linkable.groupBy("doc_id").agg(F.min("digest").alias("one"), F.max("digest").alias("another")).where("one <> another")
    repeated = linkable.join(repeated, "doc_id", "left_semi").join(classes.select("digest", "first_id"), "digest").select(
        F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    found = connected_components(links.union(repeated)).withColumnsRenamed({"node": "first_id", "component": "component_id"})
    groups = classes.select("digest", "first_id").join(found, "first_id", "left").select(
        "digest", F.coalesce("component_id", "first_id").alias("component_id"))
    joined = sketches.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("digest")).alias("digest"))
    alone = joined.where("digest IS NULL").withColumn("component_id", F.col("doc_id"))
    return (joined.join(groups, "digest").unionByName(alone)
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def without_near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, in unchanged columns."""
    dropped = near_duplicates(docs, words, similarity).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents, on two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words=2)
