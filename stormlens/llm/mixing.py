"""Mix text sources to target weights by hash thresholds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from stormlens.operators.joins import bounded_broadcast
from stormlens.session import stored

WORDS = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 12
LEVELS = 4
KEY_BITS = BUCKET_BITS * LEVELS


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")


def _source_key() -> Column:
    """The source as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))


def _position() -> Column:
    """A fixed pseudo-random place of a document between 0 and 2**KEY_BITS."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - KEY_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[float], cap: float) -> DataFrame:
    """Add ``target`` to a table of (source, source_key, source_size).

    Sources in code point order (null last) take the weights in turn and share the total size.
    No target exceeds ``cap`` times its source's size; what is cut goes to the others by
    weight. The sources that reach their cap are those with the smallest ratio of cap to
    weight, so running sums in that order settle all of them at once.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    by_ratio = Window.orderBy("ratio", "source_key")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weighed = (sizes.withColumn("turn", (F.row_number().over(in_order) - 1) % len(weights))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("turn") + 1))
               .withColumn("most", cap * F.col("source_size"))
               .withColumn("ratio", F.col("most") / F.col("weight"))
               .withColumn("left", F.sum("source_size").over(everything)
                           - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
               .withColumn("weight_left", F.sum("weight").over(everything)
                           - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
               .withColumn("capped", F.col("ratio") * F.col("weight_left") <= F.col("left")))
    free = ~F.col("capped")
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(F.when(F.col("capped"), F.col("most"))).over(everything), F.lit(0.0)))
             / F.sum(F.when(free, F.col("weight"))).over(everything))
    return weighed.withColumn("target", F.when(free, share * F.col("weight")).otherwise(F.col("most"))).select(
        "source_key", "source_size", "target")


def mixing_thresholds(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), cap: float = 3) -> DataFrame:
    """How often each source's documents are taken: (source_key, source_size, target, repeats, threshold).

    Every document is taken ``repeats`` times, and once more if its place lies below
    ``threshold``. A histogram of sizes by source and hash bucket finds the bucket in which the
    budget ends; only that bucket is split again, until it holds single documents. No document
    is ever sorted, and a larger budget always takes a superset of a smaller one.
    """
    placed = stored(docs.select(_source_key().alias("source_key"), "source", _size().alias("size"),
                                _position().alias("place")), "mixing-sizes")
    sizes = placed.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, cap)
    targets = stored(targets.withColumn("repeats", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))),
                     "mixing-targets")
    open_ = targets.select("source_key", F.lit(0).cast("long").alias("prefix"),
                           (F.col("target") - F.col("repeats") * F.col("source_size")).alias("budget"))
    running = Window.partitionBy("source_key").orderBy("slot")
    for level in range(1, LEVELS + 1):
        shift = KEY_BITS - level * BUCKET_BITS
        slot = F.shiftright("place", shift)
        histogram = (placed.select("source_key", F.shiftright("place", shift + BUCKET_BITS).alias("prefix"), slot.alias("slot"), "size")
                     .join(open_.select("source_key", "prefix", "budget"), ["source_key", "prefix"])
                     .groupBy("source_key", "budget", "slot").agg(F.sum("size").alias("size"))
                     .withColumn("until", F.sum("size").over(running)))
        boundary = (histogram.where("until > budget").groupBy("source_key")
                    .agg(F.min_by(F.struct(F.col("slot").alias("prefix"), (F.col("budget") - F.col("until") + F.col("size")).alias("budget"), "size"), "slot").alias("b"))
                    .select("source_key", "b.*"))
        open_ = stored(boundary, "mixing-boundary")
    nearer = F.col("prefix") + (F.col("size") < 2 * F.col("budget")).cast("long")
    ends = open_.select("source_key", nearer.alias("threshold"))
    return targets.join(ends, "source_key", "left").fillna({"threshold": 1 << KEY_BITS})


def _taken(docs: DataFrame, weights: Sequence[float], cap: float) -> DataFrame:
    """(row, size, source_size, target, copies): the whole row kept apart from new columns.

    There is one threshold per source. If that table is small, as checked, documents stay where
    they are and a dominant source is no hot spot.
    """
    rows = docs.select(F.struct("*").alias("row"), _source_key().alias("source_key"), _position().alias("place"),
                       _size().alias("size"))
    copies = (F.col("repeats") + (F.col("place") < F.col("threshold")).cast("long")).alias("copies")
    return rows.join(bounded_broadcast(mixing_thresholds(docs, weights, cap)), "source_key").select(
        "row", "size", "source_size", "target", copies)


def mix_decisions(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), cap: float = 3) -> DataFrame:
    """Per row of ``docs`` (doc_id, text, source): doc_id, size, source_size, target, taken, copies.

    ``size`` counts words, ``taken`` the words the mix takes with repeats. Null texts have size 0
    and a null source is a source of its own. Rows equal in id and text are taken or left
    together. An empty table gives an empty result; sources without words get target 0.
    """
    return _taken(docs.select("doc_id", "text", "source"), weights, cap).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def mixed(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), cap: float = 3) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is taken, with unchanged columns."""
    return _taken(docs, weights, cap).where("copies > 0").select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents by source."""
    return mix_decisions(spark.read.parquet(f"{folder}/documents.parquet"))
