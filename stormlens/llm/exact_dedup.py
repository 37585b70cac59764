"""Exact duplicate texts, found by content hash and confirmed byte for byte."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stormlens.session import stored


def md5_bits(text: Column) -> Column:
    """The 128-bit MD5 of a text as 16 bytes."""
    return F.unhex(F.md5(text))


def exact_copies(docs: DataFrame, keep: str = "smallest",
                 content_hash: Callable[[Column], Column] = md5_bits) -> DataFrame:
    """Decide for every row of ``docs`` (doc_id, text) which of its equal texts stays.

    Returns doc_id, keep_id, group_size, kept, text_sha256. ``keep`` names the id that stays,
    ``smallest`` or ``largest``.

    Texts are grouped by hash *and* bytes, with partial aggregation in every task, so a text
    that fills a third of the corpus travels once per task. Only ids and hashes take part in
    the join that brings the decision back. Texts that differ but share a hash are rare; they
    are joined once more on their bytes.

    A null text counts as empty. Rows that repeat an id share its fate. A missing id never
    stays unless the whole group has none. An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    chosen = F.min if keep == "smallest" else F.max
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("body"))
            .withColumn("hash", content_hash(F.col("body"))))
    texts = rows.groupBy("hash", "body").agg(chosen("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    hashes = stored(texts.groupBy("hash").agg(F.count("*").alias("texts"), F.max("keep_id").alias("keep_id"),
                                              F.max("group_size").alias("group_size")), "content-hashes")
    digest = F.sha2("body", 256).alias("text_sha256")
    decided = rows.select("doc_id", "hash", digest).join(hashes.where("texts = 1").drop("texts"), "hash")
    clashing = hashes.where("texts > 1").select("hash")
    if not clashing.isEmpty():
        apart = rows.join(clashing, "hash").join(texts.join(clashing, "hash"), ["hash", "body"])
        decided = decided.unionByName(apart.withColumn("text_sha256", digest).drop("body"))
    return decided.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among all documents; of equal texts the newest (largest id) stays."""
    return exact_copies(spark.read.parquet(f"{folder}/documents.parquet"), keep="largest")
