"""Place documents on shards through a permutation-filled lookup table."""

from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession, functions as F

TABLE_SIZE = 65_537  # prime, so every step size visits every slot
SHARDS = 256


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard number of each slot.

    Every shard prefers the slots in an order of its own, a start and a step drawn from its
    name. The shards take turns and claim their next free slot until all are taken. Shares
    differ by one slot at most, and adding or removing a shard moves few other slots.
    """
    if not 0 < len(shards) <= size:
        raise ValueError("there must be at least one shard and no more shards than slots")

    def drawn(name: str, key: bytes, most: int) -> int:
        return int.from_bytes(blake2b(name.encode(), digest_size=8, key=key).digest()) % most

    at = [drawn(s, b"start", size) for s in shards]
    step = [1 + drawn(s, b"step", size - 1) for s in shards]
    slots = [-1] * size
    for turn in range(size):
        k = turn % len(shards)
        while slots[at[k]] >= 0:
            at[k] = (at[k] + step[k]) % size
        slots[at[k]] = k
    return slots


def with_shard(docs: DataFrame, shards: int = SHARDS, size: int = TABLE_SIZE) -> DataFrame:
    """``docs`` with a ``shard`` column (replaced if there is one), placed by doc_id.

    The table has ``size`` rows whatever the corpus holds, so it is broadcast and each document
    finds its shard by one lookup, without a shuffle. Rows without an id are placed by their
    text. Rows that repeat an id share a shard. An empty table gives an empty result.
    """
    slots = lookup_table([f"shard-{k}" for k in range(shards)], size)
    table = docs.sparkSession.createDataFrame(list(enumerate(slots)), "slot int, shard int")
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    rows = docs.drop("shard").select(F.struct("*").alias("row"), F.pmod(key, F.lit(size)).cast("int").alias("slot"))
    return rows.join(F.broadcast(table), "slot").select("row.*", "shard")


def write_shards(placed: DataFrame, folder: str) -> None:
    """Write documents with their ``shard`` into one folder per shard; large shards are split."""
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return with_shard(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).select("doc_id", "shard")
