"""Labels that are misspelt or written differently, and the label each belongs to."""

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import StringType

from stormlens.session import materialise

LEAST_LENGTH = 8
LEAST_RATIO = 20
DOUBLINGS = 4  # a chain of 16 typos would need 20**16 rows


@F.pandas_udf(StringType())
def written_form(labels: pd.Series) -> pd.Series:
    """Labels in compatible Unicode characters, upper case, with single spaces inside only."""
    return labels.map(lambda label: " ".join(unicodedata.normalize("NFKC", label).upper().split()))


def is_one_slip(a: str, b: str):
    """Whether two columns differ by one character added, dropped or replaced, or by two swapped neighbours."""
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda k: F.concat(
        F.substring(a, F.lit(1), k - 1), F.substring(a, k + 1, F.lit(1)), F.substring(a, k, F.lit(1)),
        F.substring(a, k + 2, F.length(a))) == F.col(b))
    return (F.col(a) != F.col(b)) & ((F.levenshtein(a, b) <= 1) | (F.length(a) == F.length(b)) & swapped)


def _one_left_out(text: str):
    """The text itself and with each of its characters left out."""
    shorter = F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), lambda k: F.concat(
        F.substring(text, F.lit(1), k - 1), F.substring(text, k + 1, F.length(text))))
    return F.explode(F.array_distinct(F.array_append(shorter, F.col(text))))


def label_repairs(counts: DataFrame, least_length: int = LEAST_LENGTH, least_ratio: int = LEAST_RATIO) -> DataFrame:
    """(label, n, repaired, reason) for every row of ``counts`` (label, n).

    Labels of one written form belong together. A form of ``least_length`` characters is a typo
    of the most frequent form one slip away that has ``least_ratio`` times its rows. Two texts
    one slip apart agree once a character is left out of one or both: such shortened texts are
    joined, so no label is compared with all others.
    """
    labels = materialise(counts.withColumn("form", written_form("label")))
    forms = labels.groupBy("form").agg(F.sum("n").alias("rows"))
    rare = forms.where(F.length("form") >= least_length).select(F.col("form").alias("typo"), F.col("rows").alias("typo_rows"))
    near = (rare.withColumn("part", _one_left_out("typo")).join(forms.withColumn("part", _one_left_out("form")), "part")
            .where((F.col("rows") >= least_ratio * F.col("typo_rows")) & is_one_slip("typo", "form")))
    best = near.groupBy("typo").agg(F.min(F.struct(-F.col("rows"), "form")).alias("best"))
    links = materialise(forms.join(best, forms["form"] == best["typo"], "left").select("form", F.coalesce("best.form", "form").alias("end")))
    for _ in range(DOUBLINGS):  # each pass follows twice as many typos of typos
        ends = links.select(F.col("form").alias("end"), F.col("end").alias("further"))
        links = materialise(links.join(ends, "end").select("form", F.col("further").alias("end")))

    first = F.row_number().over(Window.partitionBy("form").orderBy(F.desc("n"), "label")) == 1
    names = labels.withColumn("first", first).where("first").select(F.col("form").alias("end"), F.col("label").alias("repaired"))
    found = labels.join(links, "form").join(names, "end")
    reason = F.when(F.col("repaired") == F.col("label"), F.lit(None)).when(F.col("form") == F.col("end"), "writing").otherwise("typo")
    return found.select("label", "n", "repaired", reason.alias("reason"))
