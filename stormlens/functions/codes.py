"""Weather code flags from the present-weather text."""

from pyspark.sql import Column, functions as F


def weather_flag(col, code: str) -> Column:
    """1 when ``code`` occurs in the text before the first '|' (case-sensitive), else 0.

    Null or empty text gives 0; codes after a pipe are ignored.
    """
    c = F.col(col) if isinstance(col, str) else col
    head = F.substring_index(F.coalesce(c, F.lit("")), "|", 1)
    return head.contains(code).cast("int")
