"""Join helpers that keep broadcasts behind a proven size bound."""

from pyspark.sql import DataFrame, functions as F

from stormlens import presets
from stormlens.session import materialise


def bounded_broadcast(df: DataFrame, limit: int = presets.BROADCAST_ROW_LIMIT,
                      limit_bytes: int = presets.BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only if it stays within ``limit`` rows and ``limit_bytes``.

    The table is written once to the checkpoint folder, so the size check and the join read one
    computation of it and nothing stays cached. Beyond a bound the table is returned unmarked
    and Spark plans a shuffle join.
    """
    kept = materialise(df)
    width = sum((F.coalesce(F.octet_length(c), F.lit(0)) + 16 if kind == "string" else F.lit(8) for c, kind in df.dtypes), F.lit(8))
    size = kept.agg(F.count("*").alias("rows"), F.coalesce(F.sum(width), F.lit(0)).alias("bytes")).first()
    return F.broadcast(kept) if size["rows"] <= limit and size["bytes"] <= limit_bytes else kept
