"""Cleaning the complaint feed: validity checks, the offence dictionary, encoding.

Incident rows are never shuffled here: the dictionary is built from a distinct over one
column (map-side combined to the vocabulary) and joined back as a size-checked broadcast.
"""

import datetime

from pyspark.sql import DataFrame, Window, functions as F

from stormlens import presets
from stormlens.functions.timeparse import complaint_date, complaint_time, slot_minute, well_formed_complaint_time
from stormlens.operators.joins import bounded_broadcast
from stormlens.session import materialise
from stormlens.sources.feeds import drop_complaint_headers


def has_label(col="ofns_desc"):
    c = F.col(col)
    return c.isNotNull() & (c != "")


def eligible_rows(raw: DataFrame) -> DataFrame:
    """Rows that carry an incident: not a header copy, and with a non-empty label."""
    return drop_complaint_headers(raw).where(has_label())


def with_incident_slot(df: DataFrame, date_col="cmplnt_fr_dt", time_col="cmplnt_fr_tm",
                       well_formed=False, only_valid=False) -> DataFrame:
    """Add date_ok, time_ok, slot_date and slot_minute (null unless both are valid).

    ``well_formed`` says the rows already passed ``well_formed_complaint_time``.
    ``only_valid`` keeps only rows whose date and time are both valid. The filter is
    written on the two flags: Spark evaluates filter conditions without sharing common
    subexpressions, so a filter on the derived slot would parse the strings many times.
    """
    date = complaint_date(date_col, well_formed)
    t = complaint_time(time_col, well_formed)
    df = df.withColumns({"date_ok": date.isNotNull(), "time_ok": t["ok"]})
    if only_valid:
        return df.where(F.col("date_ok") & F.col("time_ok")).withColumns({
            "slot_date": date, "slot_minute": slot_minute(t["hour"], t["minute"], presets.SLOT_MINUTES)})
    both = F.col("date_ok") & F.col("time_ok")
    return df.withColumns({
        "slot_date": F.when(both, date),
        "slot_minute": F.when(both, slot_minute(t["hour"], t["minute"], presets.SLOT_MINUTES)),
    })


def complaint_time_check(raw: DataFrame) -> DataFrame:
    """Every raw line (header copies excluded) with its checks and the first failing reason."""
    df = with_incident_slot(drop_complaint_headers(raw)).withColumn("label_ok", has_label())
    reason = (F.when(~F.col("label_ok"), "label").when(~F.col("date_ok"), "date")
              .when(~F.col("time_ok"), "time"))
    return df.select("cmplnt_num", "date_ok", "time_ok", "label_ok", "slot_date", "slot_minute",
                     reason.alias("reason"))


class DictionaryError(ValueError):
    """The offence vocabulary cannot carry the pinned codes."""


def _pin_permutation(codes: dict, pins) -> dict:
    """Apply (label, target) pins in order as swaps; return {old code: new code} for moved codes."""
    position = {}   # original code -> current code
    holder = {}     # current code -> original code
    for label, target in pins:
        own = codes[label]
        here = position.get(own, own)
        displaced = holder.get(target, target)
        position[own], holder[target] = target, own
        position[displaced], holder[here] = here, displaced
    return {old: new for old, new in position.items() if old != new}


def offence_dictionary(raw: DataFrame, pins=presets.DICTIONARY_PINS,
                       min_labels=presets.MIN_DICTIONARY_LABELS) -> DataFrame:
    """Number the distinct labels in binary (UTF-8 byte) order from 0, then apply the pins.

    Labels are taken exactly as stored. Raises ``DictionaryError`` when a pinned label is
    missing or the vocabulary is smaller than ``min_labels``. The numbering window runs on
    the distinct labels only, a vocabulary that does not grow with the feed.
    """
    labels = eligible_rows(raw).select(F.col("ofns_desc").alias("label")).distinct()
    # Probed below, then joined to every incident.
    numbered = materialise(labels.withColumn("code", (F.row_number().over(Window.orderBy("label")) - 1).cast("int")))
    probe = numbered.agg(F.count(F.lit(1)).alias("n"),
                         *[F.max(F.when(F.col("label") == lab, F.col("code"))).alias(f"p{i}")
                           for i, (lab, _) in enumerate(pins)]).first()
    n = probe["n"]
    codes = {lab: probe[f"p{i}"] for i, (lab, _) in enumerate(pins)}
    missing = [lab for lab, code in codes.items() if code is None]
    if missing:
        raise DictionaryError(f"pinned labels missing from the feed: {missing}")
    if n < min_labels:
        raise DictionaryError(f"{n} labels; the pins need at least {min_labels}")
    moves = _pin_permutation(codes, pins)
    mapped = F.col("code")
    if moves:
        mapped = F.when(F.col("code").isin(list(moves)), F.create_map(
            *[F.lit(x) for kv in moves.items() for x in kv])[F.col("code")]).otherwise(F.col("code"))
    return numbered.select(mapped.cast("int").alias("code"), "label")


def encode_labels(df: DataFrame, dictionary: DataFrame, label_col="ofns_desc",
                  limit=presets.BROADCAST_ROW_LIMIT) -> DataFrame:
    """Add ``type``: the dictionary code of the exact label, or -1 when it is absent."""
    d = bounded_broadcast(dictionary.select(F.col("label").alias(label_col), F.col("code")), limit)
    return (df.join(d, label_col, "left")
            .withColumn("type", F.coalesce(F.col("code"), F.lit(-1)).cast("int")).drop("code"))


def clean_incidents(raw: DataFrame, dictionary: DataFrame, keep_label=False, years=None) -> DataFrame:
    """One clean incident per eligible line with a valid start date and time.

    Repeated lines and repeated complaint numbers are separate incidents. ``years`` is an
    optional inclusive (first, last) range of slot years; by default no year filter.
    """
    rows = drop_malformed_incidents(raw, years)
    enc = encode_labels(rows.select("slot_date", "slot_minute", "ofns_desc"), dictionary)
    cols = ["slot_date", "slot_minute", "type"]
    if keep_label:
        cols.append(F.col("ofns_desc").alias("label"))
    return enc.select(*cols)


def drop_malformed_incidents(raw: DataFrame, years=None) -> DataFrame:
    """Eligible lines (no header, a label) whose start date and time are valid, with their
    slot_date and slot_minute; only those of ``years`` (first, last) if given."""
    shaped = eligible_rows(raw).where(well_formed_complaint_time())
    if years:
        # The year is the last field of a well-formed date: a cheap test on the raw text.
        year = F.substring_index(F.col("cmplnt_fr_dt"), "/", -1).try_cast("int")
        shaped = shaped.where(year.between(*years))
    return with_incident_slot(shaped, well_formed=True, only_valid=True)


def started_incidents(raw: DataFrame, years=None) -> DataFrame:
    """(cmplnt_num, label, started) of every eligible line with a valid start, to the minute."""
    time = complaint_time("cmplnt_fr_tm", checked=True)
    date = F.col("slot_date")  # the start date: no rollover here
    started = F.make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date), time["hour"], time["minute"], F.lit(0))
    return drop_malformed_incidents(raw, years).select("cmplnt_num", F.col("ofns_desc").alias("label"), started.alias("started"))


def filter_categories(df: DataFrame, values, col: str = "label") -> DataFrame:
    """Keep rows whose category (a label or a code) is one of ``values``."""
    return df.where(F.col(col).isin(list(values)))


def filter_years(df: DataFrame, lo=presets.YEAR_RANGE[0], hi=presets.YEAR_RANGE[1],
                 date_col="slot_date") -> DataFrame:
    """Keep rows whose date lies in the inclusive year range (a range on the date,
    so Parquet min/max statistics can skip row groups)."""
    return df.where(F.col(date_col).between(F.lit(datetime.date(lo, 1, 1)), F.lit(datetime.date(hi, 12, 31))))
