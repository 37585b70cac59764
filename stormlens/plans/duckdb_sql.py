"""The counting queries stated as plain SQL over the raw feeds (DuckDB dialect).

Each constant is a complete statement over the views ``weather_feed``, ``complaint_feed``
and ``risk_requests``. They restate what the Spark plans compute in a second, independent
way, and the test suite compares the two on real tables. Shared steps are written once as
CTE text and joined into the statements below.
"""

# Readings that may represent their slot (default rules), with slot and condition.
_READINGS = """
readings AS (
  SELECT *,
    CAST(ts AS DATE) AS slot_date,
    CAST(((hour(ts) * 60 + minute(ts) + 30) // 60) * 60 AS INTEGER) AS slot_minute,
    CASE WHEN regexp_matches(dry_bulb_temp, '^-?[0-9]+$') THEN TRY_CAST(dry_bulb_temp AS INTEGER) END AS temp,
    CASE WHEN regexp_matches(relative_humidity, '^-?[0-9]+$') THEN TRY_CAST(relative_humidity AS INTEGER) END AS humidity,
    CAST(contains(split_part(coalesce(present_weather, ''), '|', 1), 'RA') AS INTEGER) AS rain,
    CAST(contains(split_part(coalesce(present_weather, ''), '|', 1), 'SN') AS INTEGER) AS snow,
    CAST(contains(split_part(coalesce(present_weather, ''), '|', 1), 'FG') AS INTEGER) AS fog
  FROM (
    SELECT *, CASE WHEN regexp_matches(obs_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$')
                   THEN try_strptime(obs_time, '%Y-%m-%dT%H:%M:%S') END AS ts
    FROM weather_feed
    WHERE station <> 'station'
      AND dry_bulb_temp IS NOT NULL AND dry_bulb_temp <> '' AND NOT contains(dry_bulb_temp, 's')
      AND relative_humidity IS NOT NULL AND relative_humidity <> '' AND NOT contains(relative_humidity, '*')
  ) WHERE ts IS NOT NULL
)"""

_OBSERVATIONS = _READINGS + """,
observations AS (
  SELECT slot_date, slot_minute, temp, rain, snow, fog, humidity FROM (
    SELECT *, row_number() OVER (PARTITION BY slot_date, slot_minute
      ORDER BY ts, report_type NULLS FIRST, dry_bulb_temp NULLS FIRST,
               relative_humidity NULLS FIRST, present_weather NULLS FIRST) AS rn
    FROM readings) WHERE rn = 1
)"""

# Offence dictionary: sorted labels numbered from 0, then three pins applied as swaps.
_DICTIONARY = """
eligible AS (
  SELECT * FROM complaint_feed
  WHERE coalesce(cmplnt_fr_dt <> 'CMPLNT_FR_DT', TRUE) AND ofns_desc IS NOT NULL AND ofns_desc <> ''
),
numbered AS (
  SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT ofns_desc AS label FROM eligible)
),
pin1 AS (
  SELECT label, CASE WHEN label = 'BURGLARY' THEN 3
                     WHEN code = 3 THEN (SELECT code FROM numbered WHERE label = 'BURGLARY')
                     ELSE code END AS code FROM numbered
),
pin2 AS (
  SELECT label, CASE WHEN label = 'FELONY ASSAULT' THEN 9
                     WHEN code = 9 THEN (SELECT code FROM pin1 WHERE label = 'FELONY ASSAULT')
                     ELSE code END AS code FROM pin1
),
dictionary AS (
  SELECT label, CASE WHEN label = 'RAPE' THEN 45
                     WHEN code = 45 THEN (SELECT code FROM pin2 WHERE label = 'RAPE')
                     ELSE code END AS code FROM pin2
)"""

# Clean incidents with label (all years).
_INCIDENTS = _DICTIONARY + """,
parsed AS (
  SELECT ofns_desc AS label,
    CASE WHEN regexp_matches(cmplnt_fr_dt, '^[0-9]+/[0-9]+/[0-9]+$')
         THEN try(make_date(CAST(split_part(cmplnt_fr_dt, '/', 3) AS BIGINT),
                            CAST(split_part(cmplnt_fr_dt, '/', 1) AS BIGINT),
                            CAST(split_part(cmplnt_fr_dt, '/', 2) AS BIGINT))) END AS d,
    CASE WHEN regexp_matches(cmplnt_fr_tm, '^[0-9]+:[0-9]+:[^:]*$')
         THEN TRY_CAST(split_part(cmplnt_fr_tm, ':', 1) AS INTEGER) END AS hh,
    CASE WHEN regexp_matches(cmplnt_fr_tm, '^[0-9]+:[0-9]+:[^:]*$')
         THEN TRY_CAST(split_part(cmplnt_fr_tm, ':', 2) AS INTEGER) END AS mm
  FROM eligible
),
incidents AS (
  SELECT p.d AS slot_date, CAST(((p.hh * 60 + p.mm + 30) // 60) * 60 AS INTEGER) AS slot_minute,
         d.code AS type, p.label
  FROM parsed p JOIN dictionary d ON p.label = d.label
  WHERE p.d IS NOT NULL AND p.hh BETWEEN 0 AND 23 AND p.mm BETWEEN 0 AND 59
)"""

_ENRICHED = _OBSERVATIONS + "," + _INCIDENTS + """,
enriched AS (
  SELECT i.slot_date, i.slot_minute, i.type, i.label, o.temp, o.rain, o.snow, o.fog, o.humidity
  FROM incidents i JOIN observations o ON i.slot_date = o.slot_date AND i.slot_minute = o.slot_minute
  WHERE year(i.slot_date) BETWEEN 2006 AND 2017
    AND o.temp IS NOT NULL AND o.humidity IS NOT NULL
)"""

_SEGMENTS = """,
segmented AS (
  SELECT 'overall' AS segment, * FROM enriched
  UNION ALL SELECT 'burglary', * FROM enriched WHERE label = 'BURGLARY'
  UNION ALL SELECT 'assault', * FROM enriched WHERE label = 'FELONY ASSAULT'
  UNION ALL SELECT 'rape', * FROM enriched WHERE label = 'RAPE'
),
segment_frequency AS (
  SELECT segment, temp, rain, snow, fog, humidity, count(*) AS freq
  FROM segmented GROUP BY ALL
)"""

_EXPOSURE = """,
exposure AS (
  SELECT temp, rain, snow, fog, humidity, count(*) AS observed,
         count(*) / sum(count(*)) OVER () AS share
  FROM observations WHERE temp IS NOT NULL AND humidity IS NOT NULL
  GROUP BY ALL
)"""

CLEAN_WEATHER_FEED_SQL = "WITH" + _OBSERVATIONS + "\nSELECT * FROM observations"

OFFENCE_DICTIONARY_SQL = "WITH" + _DICTIONARY + "\nSELECT code, label FROM dictionary"

CLEAN_COMPLAINT_FEED_SQL = "WITH" + _INCIDENTS + "\nSELECT slot_date, slot_minute, type FROM incidents"

ENRICHED_INCIDENTS_SQL = "WITH" + _ENRICHED + "\nSELECT * FROM enriched"

CONDITION_FREQUENCY_SQL = "WITH" + _ENRICHED + """
SELECT temp, rain, snow, fog, humidity, count(*) AS freq FROM enriched GROUP BY ALL"""

SEGMENT_FREQUENCY_SQL = "WITH" + _ENRICHED + _SEGMENTS + "\nSELECT * FROM segment_frequency"

OFFENCE_CONDITION_COUNTS_SQL = "WITH" + _ENRICHED + """
SELECT type, temp, rain, snow, fog, humidity, count(*) AS n FROM enriched GROUP BY ALL"""

SLOT_OFFENCE_COUNTS_SQL = "WITH" + _ENRICHED + """
SELECT CAST(year(slot_date) AS INTEGER) AS year, CAST(month(slot_date) AS INTEGER) AS month,
       CAST(day(slot_date) AS INTEGER) AS day, slot_minute, type, temp, rain, snow, fog, humidity,
       count(*) AS n
FROM enriched GROUP BY ALL"""

SIX_OFFENCE_INCIDENTS_SQL = "WITH" + _ENRICHED + """
SELECT * FROM enriched
WHERE label IN ('BURGLARY', 'FELONY ASSAULT', 'CRIMINAL MISCHIEF', 'MURDER', 'RAPE', 'ROBBERY')"""

CONDITION_EXPOSURE_SQL = "WITH" + _OBSERVATIONS + _EXPOSURE + "\nSELECT * FROM exposure"

EXPOSURE_RARITY_RANKING_SQL = "WITH" + _OBSERVATIONS + _EXPOSURE + """
SELECT *, CAST(row_number() OVER (ORDER BY share, temp, rain, snow, fog, humidity) AS INTEGER) AS pos
FROM exposure"""

EXPOSURE_ADJUSTED_RANKING_SQL = "WITH" + _ENRICHED + _EXPOSURE + """,
adjusted AS (
  SELECT f.*, e.observed, e.share, CAST(trunc(f.freq / e.share) AS BIGINT) AS adjusted
  FROM (SELECT temp, rain, snow, fog, humidity, count(*) AS freq FROM enriched GROUP BY ALL) f
  JOIN exposure e USING (temp, rain, snow, fog, humidity)
)
SELECT *, CAST(rank() OVER (ORDER BY adjusted DESC) AS INTEGER) AS rank FROM adjusted"""

SEGMENT_EXPOSURE_ADJUSTED_RANKING_SQL = "WITH" + _ENRICHED + _SEGMENTS + _EXPOSURE + """,
adjusted AS (
  SELECT f.segment, f.temp, f.rain, f.snow, f.fog, f.humidity, f.freq, e.share,
         CAST(trunc(f.freq / e.share) AS BIGINT) AS adjusted
  FROM segment_frequency f JOIN exposure e USING (temp, rain, snow, fog, humidity)
)
SELECT *, CAST(rank() OVER (PARTITION BY segment ORDER BY adjusted DESC) AS INTEGER) AS rank FROM adjusted"""

CONDITION_HOURLY_RATE_SQL = "WITH" + _ENRICHED + _SEGMENTS + _EXPOSURE + """
SELECT f.segment, f.temp, f.rain, f.snow, f.fog, f.humidity, f.freq, e.observed, f.freq / e.observed AS rate
FROM segment_frequency f JOIN exposure e USING (temp, rain, snow, fog, humidity)"""

CONDITION_TOP_OFFENCES_SQL = "WITH" + _ENRICHED + """
SELECT *, CAST(row_number() OVER (PARTITION BY temp, rain, snow, fog, humidity ORDER BY n DESC, type) AS INTEGER) AS pos
FROM (SELECT temp, rain, snow, fog, humidity, type, count(*) AS n FROM enriched GROUP BY ALL)"""

JOIN_COVERAGE_SQL = "WITH" + _ENRICHED + """
SELECT CAST(y AS INTEGER) AS year, incidents, coalesce(matched, 0) AS matched,
       coalesce(matched, 0) / incidents AS share
FROM (SELECT year(slot_date) AS y, count(*) AS incidents FROM incidents
      WHERE year(slot_date) BETWEEN 2006 AND 2017 GROUP BY ALL)
LEFT JOIN (SELECT year(slot_date) AS y, count(*) AS matched FROM enriched GROUP BY ALL) USING (y)"""

MARGINAL_FREQUENCY_SQL = "WITH" + _ENRICHED + """,
long AS (
  SELECT 'temp' AS variable, temp AS value, type FROM enriched
  UNION ALL SELECT 'humidity', humidity, type FROM enriched
  UNION ALL SELECT 'rain', rain, type FROM enriched
  UNION ALL SELECT 'snow', snow, type FROM enriched
  UNION ALL SELECT 'fog', fog, type FROM enriched
)
SELECT variable, value, CAST(NULL AS INTEGER) AS type, count(*) AS freq FROM long GROUP BY variable, value
UNION ALL
SELECT variable, value, type, count(*) AS freq FROM long GROUP BY variable, value, type"""

BINNED_TEMPERATURE_FREQUENCY_SQL = "WITH" + _ENRICHED + """
SELECT CAST(floor((temp + 5) / 10) * 10 AS INTEGER) AS bin, count(*) AS freq FROM enriched GROUP BY ALL"""

VALUE_BUCKETS_SQL = "WITH" + _OBSERVATIONS + """
SELECT temp,
       CAST(trunc((temp + 5) / 10) * 10 AS INTEGER) AS truncate_bucket,
       CAST(floor((temp + 5) / 10) * 10 AS INTEGER) AS floor_bucket,
       CAST(round_even(temp / 10, 0) * 10 AS INTEGER) AS half_even_bucket,
       count(*) AS readings
FROM observations WHERE temp IS NOT NULL GROUP BY ALL"""

WEATHER_HISTOGRAMS_SQL = "WITH" + _OBSERVATIONS + """,
buckets AS (
  SELECT 'temp' AS variable, CAST(b AS INTEGER) AS bucket FROM range(0, 101, 10) t(b)
  UNION ALL SELECT 'humidity', CAST(b AS INTEGER) FROM range(10, 101, 10) t(b)
),
values_ AS (
  SELECT 'temp' AS variable, CAST(trunc((temp + 5) / 10) * 10 AS INTEGER) AS bucket FROM observations WHERE temp IS NOT NULL
  UNION ALL
  SELECT 'humidity', CAST(trunc((humidity + 5) / 10) * 10 AS INTEGER) FROM observations WHERE humidity IS NOT NULL
)
SELECT b.variable, b.bucket, count(v.bucket) AS n
FROM buckets b LEFT JOIN values_ v ON b.variable = v.variable AND b.bucket = v.bucket
GROUP BY b.variable, b.bucket"""

WEATHER_FLAG_COUNTS_SQL = "WITH" + _OBSERVATIONS + """
SELECT count(*) AS observations, count(*) FILTER (WHERE rain = 1) AS rain,
       count(*) FILTER (WHERE snow = 1) AS snow, count(*) FILTER (WHERE fog = 1) AS fog
FROM observations"""

OFFENCE_COUNTS_SQL = "WITH" + _INCIDENTS + """
SELECT d.code, d.label, count(i.type) AS n
FROM dictionary d LEFT JOIN incidents i ON i.type = d.code GROUP BY d.code, d.label"""

CLEANING_ROW_COUNTS_SQL = "WITH" + _OBSERVATIONS + "," + _INCIDENTS + """
SELECT 'weather' AS feed, (SELECT count(*) FROM weather_feed WHERE station <> 'station') AS raw_rows,
       (SELECT count(*) FROM observations) AS clean_rows
UNION ALL
SELECT 'complaints', (SELECT count(*) FROM complaint_feed WHERE coalesce(cmplnt_fr_dt <> 'CMPLNT_FR_DT', TRUE)),
       (SELECT count(*) FROM incidents)"""

PRESENT_WEATHER_FLAGS_SQL = """
SELECT present_weather,
  CAST(contains(split_part(coalesce(present_weather, ''), '|', 1), 'RA') AS INTEGER) AS rain,
  CAST(contains(split_part(coalesce(present_weather, ''), '|', 1), 'SN') AS INTEGER) AS snow,
  CAST(contains(split_part(coalesce(present_weather, ''), '|', 1), 'FG') AS INTEGER) AS fog,
  count(*) AS readings
FROM weather_feed WHERE station <> 'station' GROUP BY present_weather"""

APPROX_OFFENCE_DAYS_EXACT_SQL = "WITH" + _INCIDENTS + """
SELECT label, count(*) AS incidents, count(DISTINCT slot_date) AS days FROM incidents GROUP BY label"""


# Strict readings (integers only) with slots rolled over midnight.
_STRICT_ROLLOVER_OBSERVATIONS = """
rolled AS (
  SELECT * REPLACE (
      CASE WHEN slot_minute >= 1440 THEN CAST(slot_date + INTERVAL 1 DAY AS DATE) ELSE slot_date END AS slot_date,
      CASE WHEN slot_minute >= 1440 THEN slot_minute - 1440 ELSE slot_minute END AS slot_minute)
  FROM readings
  WHERE regexp_matches(dry_bulb_temp, '^-?[0-9]+$') AND regexp_matches(relative_humidity, '^-?[0-9]+$')
),
observations AS (
  SELECT slot_date, slot_minute, temp, rain, snow, fog, humidity FROM (
    SELECT *, row_number() OVER (PARTITION BY slot_date, slot_minute
      ORDER BY ts, report_type NULLS FIRST, dry_bulb_temp NULLS FIRST,
               relative_humidity NULLS FIRST, present_weather NULLS FIRST) AS rn
    FROM rolled) WHERE rn = 1
)"""

CLEAN_WEATHER_STRICT_ROLLOVER_SQL = "WITH" + _READINGS + "," + _STRICT_ROLLOVER_OBSERVATIONS + """
SELECT * FROM observations"""

ROLLOVER_CONDITION_FREQUENCY_SQL = "WITH" + _READINGS + "," + _STRICT_ROLLOVER_OBSERVATIONS + "," + _INCIDENTS + """,
rolled_incidents AS (
  SELECT CASE WHEN slot_minute >= 1440 THEN CAST(slot_date + INTERVAL 1 DAY AS DATE) ELSE slot_date END AS slot_date,
         CASE WHEN slot_minute >= 1440 THEN slot_minute - 1440 ELSE slot_minute END AS slot_minute
  FROM incidents
)
SELECT o.temp, o.rain, o.snow, o.fog, o.humidity, count(*) AS freq
FROM rolled_incidents i JOIN observations o USING (slot_date, slot_minute)
WHERE year(i.slot_date) BETWEEN 2006 AND 2017
GROUP BY ALL"""

_COMPLAINT_CHECKS = """
checks AS (
  SELECT cmplnt_num,
    regexp_matches(cmplnt_fr_dt, '^[0-9]+/[0-9]+/[0-9]+$')
      AND try(make_date(CAST(split_part(cmplnt_fr_dt, '/', 3) AS BIGINT),
                        CAST(split_part(cmplnt_fr_dt, '/', 1) AS BIGINT),
                        CAST(split_part(cmplnt_fr_dt, '/', 2) AS BIGINT))) IS NOT NULL AS date_ok0,
    CASE WHEN regexp_matches(cmplnt_fr_dt, '^[0-9]+/[0-9]+/[0-9]+$')
         THEN try(make_date(CAST(split_part(cmplnt_fr_dt, '/', 3) AS BIGINT),
                            CAST(split_part(cmplnt_fr_dt, '/', 1) AS BIGINT),
                            CAST(split_part(cmplnt_fr_dt, '/', 2) AS BIGINT))) END AS d,
    CASE WHEN regexp_matches(cmplnt_fr_tm, '^[0-9]+:[0-9]+:[^:]*$')
         THEN TRY_CAST(split_part(cmplnt_fr_tm, ':', 1) AS INTEGER) END AS hh,
    CASE WHEN regexp_matches(cmplnt_fr_tm, '^[0-9]+:[0-9]+:[^:]*$')
         THEN TRY_CAST(split_part(cmplnt_fr_tm, ':', 2) AS INTEGER) END AS mm,
    ofns_desc IS NOT NULL AND ofns_desc <> '' AS label_ok
  FROM complaint_feed WHERE coalesce(cmplnt_fr_dt <> 'CMPLNT_FR_DT', TRUE)
),
checked AS (
  SELECT cmplnt_num, coalesce(date_ok0, FALSE) AS date_ok,
         coalesce(hh BETWEEN 0 AND 23 AND mm BETWEEN 0 AND 59, FALSE) AS time_ok, label_ok, d, hh, mm
  FROM checks
)"""

COMPLAINT_TIME_CHECK_SQL = "WITH" + _COMPLAINT_CHECKS + """
SELECT cmplnt_num, date_ok, time_ok, label_ok,
       CASE WHEN date_ok AND time_ok THEN d END AS slot_date,
       CASE WHEN date_ok AND time_ok THEN CAST(((hh * 60 + mm + 30) // 60) * 60 AS INTEGER) END AS slot_minute,
       CASE WHEN NOT label_ok THEN 'label' WHEN NOT date_ok THEN 'date' WHEN NOT time_ok THEN 'time' END AS reason
FROM checked"""

WEATHER_READING_SLOTS_SQL = """
SELECT station, obs_time,
  CAST(ts AS DATE) AS slot_date,
  CAST(((hour(ts) * 60 + minute(ts) + 30) // 60) * 60 AS INTEGER) AS slot_minute,
  dry_bulb_temp AS temp_text, relative_humidity AS humidity_text,
  CAST(contains(split_part(coalesce(present_weather, ''), '|', 1), 'RA') AS INTEGER) AS rain,
  CAST(contains(split_part(coalesce(present_weather, ''), '|', 1), 'SN') AS INTEGER) AS snow,
  CAST(contains(split_part(coalesce(present_weather, ''), '|', 1), 'FG') AS INTEGER) AS fog,
  (dry_bulb_temp IS NULL OR dry_bulb_temp = '' OR contains(dry_bulb_temp, 's')
   OR relative_humidity IS NULL OR relative_humidity = '' OR contains(relative_humidity, '*')) AS flagged
FROM (
  SELECT *, CASE WHEN regexp_matches(obs_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$')
                 THEN try_strptime(obs_time, '%Y-%m-%dT%H:%M:%S') END AS ts
  FROM weather_feed WHERE station <> 'station'
)"""

FEED_QUALITY_REPORT_SQL = "WITH" + _COMPLAINT_CHECKS + """
SELECT 'weather' AS feed, defect, n FROM (
  SELECT count(*) FILTER (WHERE station = 'station') AS header,
         count(*) FILTER (WHERE dry_bulb_temp IS NULL OR dry_bulb_temp = '' OR contains(dry_bulb_temp, 's')) AS temp_flag,
         count(*) FILTER (WHERE relative_humidity IS NULL OR relative_humidity = '' OR contains(relative_humidity, '*')) AS humidity_flag,
         count(*) FILTER (WHERE station <> 'station' AND (NOT regexp_matches(obs_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$')
                          OR try_strptime(obs_time, '%Y-%m-%dT%H:%M:%S') IS NULL)) AS bad_time
  FROM weather_feed
) UNPIVOT (n FOR defect IN (header, temp_flag, humidity_flag, bad_time))
UNION ALL
SELECT 'complaints', 'header', count(*) FROM complaint_feed WHERE cmplnt_fr_dt = 'CMPLNT_FR_DT'
UNION ALL
SELECT 'complaints', 'short', count(*) FROM complaint_feed
WHERE ofns_desc IS NULL AND pd_desc IS NULL AND crm_atpt_cptd_cd IS NULL AND law_cat_cd IS NULL AND boro_nm IS NULL
  AND addr_pct_cd IS NULL AND prem_typ_desc IS NULL AND latitude IS NULL AND longitude IS NULL
UNION ALL SELECT 'complaints', 'no_label', count(*) FILTER (WHERE NOT label_ok) FROM checked
UNION ALL SELECT 'complaints', 'bad_date', count(*) FILTER (WHERE NOT date_ok) FROM checked
UNION ALL SELECT 'complaints', 'bad_time', count(*) FILTER (WHERE NOT time_ok) FROM checked"""

PROFILE_WEATHER_FEED_SQL = "WITH" + _OBSERVATIONS + """,
buckets AS (
  SELECT 'temp' AS metric, CAST(b AS INTEGER) AS bucket FROM range(0, 101, 10) t(b)
  UNION ALL SELECT 'humidity', CAST(b AS INTEGER) FROM range(10, 101, 10) t(b)
),
values_ AS (
  SELECT 'temp' AS metric, CAST(trunc((temp + 5) / 10) * 10 AS INTEGER) AS bucket FROM observations WHERE temp IS NOT NULL
  UNION ALL
  SELECT 'humidity', CAST(trunc((humidity + 5) / 10) * 10 AS INTEGER) FROM observations WHERE humidity IS NOT NULL
)
SELECT b.metric, b.bucket, count(v.bucket) AS n
FROM buckets b LEFT JOIN values_ v ON b.metric = v.metric AND b.bucket = v.bucket GROUP BY b.metric, b.bucket
UNION ALL SELECT 'raw_rows', NULL, count(*) FROM weather_feed WHERE station <> 'station'
UNION ALL SELECT 'clean_rows', NULL, count(*) FROM observations
UNION ALL SELECT 'rain', NULL, count(*) FILTER (WHERE rain = 1) FROM observations
UNION ALL SELECT 'snow', NULL, count(*) FILTER (WHERE snow = 1) FROM observations
UNION ALL SELECT 'fog', NULL, count(*) FILTER (WHERE fog = 1) FROM observations"""

PROFILE_COMPLAINT_FEED_SQL = "WITH" + _INCIDENTS + """
SELECT d.code, d.label, count(i.type) AS n
FROM dictionary d LEFT JOIN incidents i ON i.type = d.code GROUP BY d.code, d.label
UNION ALL SELECT NULL, 'raw_rows', count(*) FROM complaint_feed WHERE coalesce(cmplnt_fr_dt <> 'CMPLNT_FR_DT', TRUE)
UNION ALL SELECT NULL, 'clean_rows', count(*) FROM incidents"""

# The supplied dictionary is the one built from complaints whose number ends in an even digit.
ENCODE_WITH_DICTIONARY_SQL = "WITH" + _INCIDENTS.replace(
    "FROM complaint_feed\n  WHERE coalesce", "FROM complaint_feed\n  WHERE right(cmplnt_num, 1) IN ('0', '2', '4', '6', '8') AND coalesce", 1
) + """,
all_eligible AS (
  SELECT * FROM complaint_feed
  WHERE coalesce(cmplnt_fr_dt <> 'CMPLNT_FR_DT', TRUE) AND ofns_desc IS NOT NULL AND ofns_desc <> ''
),
all_parsed AS (
  SELECT ofns_desc AS label,
    CASE WHEN regexp_matches(cmplnt_fr_dt, '^[0-9]+/[0-9]+/[0-9]+$')
         THEN try(make_date(CAST(split_part(cmplnt_fr_dt, '/', 3) AS BIGINT),
                            CAST(split_part(cmplnt_fr_dt, '/', 1) AS BIGINT),
                            CAST(split_part(cmplnt_fr_dt, '/', 2) AS BIGINT))) END AS d,
    CASE WHEN regexp_matches(cmplnt_fr_tm, '^[0-9]+:[0-9]+:[^:]*$')
         THEN TRY_CAST(split_part(cmplnt_fr_tm, ':', 1) AS INTEGER) END AS hh,
    CASE WHEN regexp_matches(cmplnt_fr_tm, '^[0-9]+:[0-9]+:[^:]*$')
         THEN TRY_CAST(split_part(cmplnt_fr_tm, ':', 2) AS INTEGER) END AS mm
  FROM all_eligible
)
SELECT p.d AS slot_date, CAST(((p.hh * 60 + p.mm + 30) // 60) * 60 AS INTEGER) AS slot_minute,
       coalesce(d.code, -1) AS type
FROM all_parsed p LEFT JOIN dictionary d ON p.label = d.label
WHERE p.d IS NOT NULL AND p.hh BETWEEN 0 AND 23 AND p.mm BETWEEN 0 AND 59"""

SNAPPED_REQUESTS_SQL = """
WITH parsed AS (
  SELECT request_id, rain, snow, fog,
    CASE WHEN regexp_matches(trim(temperature), '^[+-]?[0-9]+(\\.[0-9]+)?$')
         THEN TRY_CAST(round_even(CAST(trim(temperature) AS DOUBLE) / 10, 0) * 10 AS INTEGER) END AS t,
    CASE WHEN regexp_matches(trim(humidity), '^[+-]?[0-9]+(\\.[0-9]+)?$')
         THEN TRY_CAST(round_even(CAST(trim(humidity) AS DOUBLE) / 10, 0) * 10 AS INTEGER) END AS h
  FROM risk_requests
)
SELECT request_id, coalesce(t BETWEEN 0 AND 100 AND h BETWEEN 10 AND 100, FALSE) AS valid,
       CASE WHEN t BETWEEN 0 AND 100 AND h BETWEEN 10 AND 100 THEN t END AS temp,
       CASE WHEN rain = 'on' THEN 1 ELSE 0 END AS rain,
       CASE WHEN snow = 'on' THEN 1 ELSE 0 END AS snow,
       CASE WHEN fog = 'on' THEN 1 ELSE 0 END AS fog,
       CASE WHEN t BETWEEN 0 AND 100 AND h BETWEEN 10 AND 100 THEN h END AS humidity
FROM parsed"""

READ_WEATHER_CSV_SQL = """
SELECT nullif(obs_time, '') AS obs_time, nullif(dry_bulb_temp, '') AS dry_bulb_temp,
       nullif(present_weather, '') AS present_weather, nullif(relative_humidity, '') AS relative_humidity
FROM weather_feed WHERE station <> 'station'"""

READ_COMPLAINT_CSV_SQL = """
SELECT nullif(cmplnt_fr_dt, '') AS cmplnt_fr_dt, nullif(cmplnt_fr_tm, '') AS cmplnt_fr_tm,
       nullif(ofns_desc, '') AS ofns_desc
FROM complaint_feed
WHERE coalesce(cmplnt_fr_dt <> 'CMPLNT_FR_DT', TRUE)
  AND NOT (cmplnt_fr_tm IS NULL AND cmplnt_to_dt IS NULL AND cmplnt_to_tm IS NULL AND rpt_dt IS NULL
           AND ky_cd IS NULL AND pd_cd IS NULL AND ofns_desc IS NULL AND pd_desc IS NULL
           AND crm_atpt_cptd_cd IS NULL AND law_cat_cd IS NULL AND boro_nm IS NULL AND addr_pct_cd IS NULL
           AND prem_typ_desc IS NULL AND latitude IS NULL AND longitude IS NULL)"""

STREAM_CLEAN_WEATHER_SQL = CLEAN_WEATHER_FEED_SQL
STREAM_CONDITION_COUNTS_SQL = CONDITION_FREQUENCY_SQL
STREAM_CLEAN_COMPLAINTS_SQL = CLEAN_COMPLAINT_FEED_SQL

# Statements per query name, for the suite that compares them with the Spark plans.
BY_QUERY = {
    "enriched_incidents": ENRICHED_INCIDENTS_SQL,
    "condition_frequency": CONDITION_FREQUENCY_SQL,
    "segment_frequency": SEGMENT_FREQUENCY_SQL,
    "offence_condition_counts": OFFENCE_CONDITION_COUNTS_SQL,
    "slot_offence_counts": SLOT_OFFENCE_COUNTS_SQL,
    "condition_exposure": CONDITION_EXPOSURE_SQL,
    "exposure_rarity_ranking": EXPOSURE_RARITY_RANKING_SQL,
    "exposure_adjusted_ranking": EXPOSURE_ADJUSTED_RANKING_SQL,
    "segment_exposure_adjusted_ranking": SEGMENT_EXPOSURE_ADJUSTED_RANKING_SQL,
    "condition_hourly_rate": CONDITION_HOURLY_RATE_SQL,
    "condition_top_offences": CONDITION_TOP_OFFENCES_SQL,
    "join_coverage": JOIN_COVERAGE_SQL,
    "marginal_frequency": MARGINAL_FREQUENCY_SQL,
    "binned_temperature_frequency": BINNED_TEMPERATURE_FREQUENCY_SQL,
    "value_buckets": VALUE_BUCKETS_SQL,
    "weather_histograms": WEATHER_HISTOGRAMS_SQL,
    "weather_flag_counts": WEATHER_FLAG_COUNTS_SQL,
    "offence_counts": OFFENCE_COUNTS_SQL,
    "cleaning_row_counts": CLEANING_ROW_COUNTS_SQL,
    "present_weather_flags": PRESENT_WEATHER_FLAGS_SQL,
    "rollover_condition_frequency": ROLLOVER_CONDITION_FREQUENCY_SQL,
    "complaint_time_check": COMPLAINT_TIME_CHECK_SQL,
    "weather_reading_slots": WEATHER_READING_SLOTS_SQL,
    "feed_quality_report": FEED_QUALITY_REPORT_SQL,
    "profile_weather_feed": PROFILE_WEATHER_FEED_SQL,
    "profile_complaint_feed": PROFILE_COMPLAINT_FEED_SQL,
    "encode_with_dictionary": ENCODE_WITH_DICTIONARY_SQL,
    "snapped_requests": SNAPPED_REQUESTS_SQL,
    "stream_clean_weather": STREAM_CLEAN_WEATHER_SQL,
}
