"""Profiles of the feeds: row counts, histograms, flag counts, offence counts, defects.

Each profile is one grouped pass over its table: conditional counts in a single
aggregate, then a narrow unpivot, instead of one job per printed number.
"""

from pyspark.sql import DataFrame, functions as F

from stormlens import presets
from stormlens.functions.numbers import bucket
from stormlens.functions.timeparse import complaint_date, complaint_time, reading_time
from stormlens.operators.complaints import has_label
from stormlens.sources.feeds import is_complaint_header, is_weather_header

TEMP_BUCKETS = list(range(0, 101, 10))
HUMIDITY_BUCKETS = list(range(10, 101, 10))


def _unpivot(one_row: DataFrame, entries, names=("metric", "bucket", "n")) -> DataFrame:
    """Turn named columns of a one-row aggregate into (key, bucket, value) rows."""
    parts = ", ".join(f"'{key}', {('CAST(NULL AS INT)' if b is None else int(b))}, `{col}`"
                      for key, b, col in entries)
    return one_row.select(F.expr(f"stack({len(entries)}, {parts}) as ({', '.join(names)})")) \
        .select(F.col(names[0]), F.col(names[1]).cast("int"), F.col(names[2]).cast("long"))


def _histogram_aggs(variable, buckets):
    b = bucket(variable, "truncate", 10)
    return [F.count_if(b == x).alias(f"{variable}_{x}") for x in buckets]


def weather_histograms(observations: DataFrame) -> DataFrame:
    """Temperature buckets 0..100 and humidity 10..100 (truncating rule), zeros shown."""
    agg = observations.agg(*_histogram_aggs("temp", TEMP_BUCKETS), *_histogram_aggs("humidity", HUMIDITY_BUCKETS))
    entries = ([("temp", x, f"temp_{x}") for x in TEMP_BUCKETS]
               + [("humidity", x, f"humidity_{x}") for x in HUMIDITY_BUCKETS])
    return _unpivot(agg, entries, ("variable", "bucket", "n"))


def weather_flag_counts(observations: DataFrame) -> DataFrame:
    return observations.agg(
        F.count(F.lit(1)).alias("observations"),
        *[F.count_if(F.col(f) == 1).alias(f) for f in presets.WEATHER_CODES])


def value_buckets(observations: DataFrame, col="temp") -> DataFrame:
    """Each distinct value with its bucket under the three rounding rules."""
    return (observations.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("readings"))
            .select(col, bucket(col, "truncate").alias("truncate_bucket"),
                    bucket(col, "floor").alias("floor_bucket"),
                    bucket(col, "half_even").alias("half_even_bucket"), "readings"))


def offence_counts(dictionary: DataFrame, incidents: DataFrame) -> DataFrame:
    """Every dictionary code with its label and clean incident count, zeros included."""
    per_type = incidents.groupBy("type").agg(F.count(F.lit(1)).alias("n"))
    return (dictionary.join(per_type, dictionary["code"] == per_type["type"], "left")
            .select("code", "label", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def data_rows(raw: DataFrame, feed: str) -> DataFrame:
    header = is_weather_header(raw) if feed == "weather" else is_complaint_header(raw)
    return raw.where(~header)


def cleaning_row_counts(raw_weather, clean_weather, raw_complaints, clean_complaints) -> DataFrame:
    """Data rows (header copies excluded, repeats counted) and clean rows of both feeds."""
    def count(df, feed, kind):
        return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(feed).alias("feed"), F.lit(kind).alias("kind"), "n")
    parts = [count(data_rows(raw_weather, "weather"), "weather", "raw"),
             count(clean_weather, "weather", "clean"),
             count(data_rows(raw_complaints, "complaints"), "complaints", "raw"),
             count(clean_complaints, "complaints", "clean")]
    long = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    return long.groupBy("feed").agg(
        F.max(F.when(F.col("kind") == "raw", F.col("n"))).cast("long").alias("raw_rows"),
        F.max(F.when(F.col("kind") == "clean", F.col("n"))).cast("long").alias("clean_rows"))


def profile_weather(raw: DataFrame, observations: DataFrame) -> DataFrame:
    """Long profile of the weather feed: raw and clean rows, histograms and flag counts (26 rows)."""
    raw_n = data_rows(raw, "weather").agg(F.count(F.lit(1)).alias("raw_rows"))
    clean = observations.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        *_histogram_aggs("temp", TEMP_BUCKETS), *_histogram_aggs("humidity", HUMIDITY_BUCKETS),
        *[F.count_if(F.col(f) == 1).alias(f) for f in presets.WEATHER_CODES])
    entries = ([("clean_rows", None, "clean_rows")]
               + [("temp", x, f"temp_{x}") for x in TEMP_BUCKETS]
               + [("humidity", x, f"humidity_{x}") for x in HUMIDITY_BUCKETS]
               + [(f, None, f) for f in presets.WEATHER_CODES])
    return _unpivot(raw_n, [("raw_rows", None, "raw_rows")]).unionByName(_unpivot(clean, entries))


def profile_complaints(raw: DataFrame, dictionary: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per dictionary code its clean incident count, plus raw_rows and clean_rows count rows."""
    per_code = offence_counts(dictionary, incidents)
    raw_n = data_rows(raw, "complaints").agg(F.count(F.lit(1)).alias("n")) \
        .select(F.lit(None).cast("int").alias("code"), F.lit("raw_rows").alias("label"), "n")
    clean_n = incidents.agg(F.count(F.lit(1)).alias("n")) \
        .select(F.lit(None).cast("int").alias("code"), F.lit("clean_rows").alias("label"), "n")
    return per_code.unionByName(raw_n).unionByName(clean_n)


def feed_quality_report(raw_weather: DataFrame, raw_complaints: DataFrame) -> DataFrame:
    """Rows with each kind of defect, per feed; a row may have several; zeros shown."""
    wh = is_weather_header(raw_weather)
    t, h = F.col("dry_bulb_temp"), F.col("relative_humidity")
    weather = raw_weather.agg(
        F.count_if(wh).alias("header"),
        F.count_if(t.isNull() | (t == "") | t.contains(presets.TEMP_MARKER)).alias("temp_flag"),
        F.count_if(h.isNull() | (h == "") | h.contains(presets.HUMIDITY_MARKER)).alias("humidity_flag"),
        F.count_if(~wh & ~reading_time("obs_time")["ok"]).alias("bad_time"))
    ch = is_complaint_header(raw_complaints)
    later = ["ofns_desc", "pd_desc", "crm_atpt_cptd_cd", "law_cat_cd", "boro_nm", "addr_pct_cd",
             "prem_typ_desc", "latitude", "longitude"]
    short = F.lit(True)
    for c in later:
        short = short & F.col(c).isNull()
    complaints = raw_complaints.agg(
        F.count_if(ch).alias("header"),
        F.count_if(short).alias("short"),
        F.count_if(~ch & ~has_label()).alias("no_label"),
        F.count_if(~ch & complaint_date("cmplnt_fr_dt").isNull()).alias("bad_date"),
        F.count_if(~ch & ~complaint_time("cmplnt_fr_tm")["ok"]).alias("bad_time"))
    names = ("defect", "bucket", "n")
    w = _unpivot(weather, [(d, None, d) for d in ["header", "temp_flag", "humidity_flag", "bad_time"]], names)
    c = _unpivot(complaints, [(d, None, d) for d in ["header", "short", "no_label", "bad_date", "bad_time"]], names)
    return (w.select(F.lit("weather").alias("feed"), "defect", "n")
            .unionByName(c.select(F.lit("complaints").alias("feed"), "defect", "n")))
