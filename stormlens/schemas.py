"""Declared schemas of the raw feeds and the clean tables. Nothing is inferred."""

from pyspark.sql import types as T


def _strings(names):
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


COMPLAINT_FEED_COLUMNS = [
    "cmplnt_num", "cmplnt_fr_dt", "cmplnt_fr_tm", "cmplnt_to_dt", "cmplnt_to_tm", "rpt_dt",
    "ky_cd", "pd_cd", "ofns_desc", "pd_desc", "crm_atpt_cptd_cd", "law_cat_cd", "boro_nm",
    "addr_pct_cd", "prem_typ_desc", "latitude", "longitude",
]
COMPLAINT_FEED = _strings(COMPLAINT_FEED_COLUMNS)

WEATHER_FEED_COLUMNS = [
    "station", "obs_time", "report_type", "source", "dry_bulb_temp", "dew_point_temp",
    "present_weather", "relative_humidity", "sky_conditions", "visibility", "wind_speed",
    "station_pressure", "remarks",
]
WEATHER_FEED = _strings(WEATHER_FEED_COLUMNS)

RISK_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("submitted_at", T.TimestampNTZType(), False),
    T.StructField("temperature", T.StringType(), True),
    T.StructField("humidity", T.StringType(), True),
    T.StructField("rain", T.StringType(), True),
    T.StructField("snow", T.StringType(), True),
    T.StructField("fog", T.StringType(), True),
    T.StructField("session_id", T.StringType(), True),
    T.StructField("user_agent", T.StringType(), True),
])

CLEAN_OBSERVATIONS = T.StructType([
    T.StructField("slot_date", T.DateType(), True),
    T.StructField("slot_minute", T.IntegerType(), True),
    T.StructField("temp", T.IntegerType(), True),
    T.StructField("rain", T.IntegerType(), True),
    T.StructField("snow", T.IntegerType(), True),
    T.StructField("fog", T.IntegerType(), True),
    T.StructField("humidity", T.IntegerType(), True),
])

CLEAN_INCIDENTS = T.StructType([
    T.StructField("slot_date", T.DateType(), True),
    T.StructField("slot_minute", T.IntegerType(), True),
    T.StructField("type", T.IntegerType(), True),
])

# Headerless text layout of stored clean incidents: year, month, day, minutes, type.
CLEAN_INCIDENT_TEXT_COLUMNS = ["year", "month", "day", "minutes", "type"]

DICTIONARY = T.StructType([
    T.StructField("code", T.IntegerType(), False),
    T.StructField("label", T.StringType(), False),
])
