"""The scenario grid: every combination of the grid axes, generated from one range."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from stormlens import presets


def scenario_grid(spark: SparkSession, temps=presets.GRID_TEMPS, humidities=presets.GRID_HUMIDITIES) -> DataFrame:
    """temp x rain x snow x fog x humidity (880 rows by default) without any join:
    row i of a range is decoded into its axis positions by integer division."""
    nt, nh = len(temps), len(humidities)
    i = F.col("id")
    h_idx = i % nh
    flags = (i / nh).cast("long") % 8
    t_idx = (i / (nh * 8)).cast("long")
    temp = F.element_at(F.array(*[F.lit(t) for t in temps]), (t_idx + 1).cast("int"))
    hum = F.element_at(F.array(*[F.lit(h) for h in humidities]), (h_idx + 1).cast("int"))
    return spark.range(nt * 8 * nh, numPartitions=1).select(
        temp.cast("int").alias("temp"),
        ((flags / 4).cast("long") % 2).cast("int").alias("rain"),
        ((flags / 2).cast("long") % 2).cast("int").alias("snow"),
        (flags % 2).cast("int").alias("fog"),
        hum.cast("int").alias("humidity"))
