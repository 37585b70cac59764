"""One function per named query: ``fn(spark, folder) -> DataFrame``.

``folder`` holds the raw feeds as ``complaint_feed.parquet``, ``weather_feed.parquet`` and
``risk_requests.parquet``. Every function reads the whole tables and returns a lazy
DataFrame; nothing is collected except small checks (dictionary pins, split sizes) and
model statistics whose size is fixed by the number of segments and features.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from stormlens import presets
from stormlens.functions.numbers import bucket, grid_cell
from stormlens.functions.timeparse import complaint_date
from stormlens.operators import (
    align, complaints, frequency, hours, labels, profile, regression, risk, shifts, sketches,
    time_windows, weather,
)
from stormlens.session import materialise, scratch_folder
from stormlens.plans.tables import FeedTables
from stormlens.sources.feeds import FeedPaths
from stormlens.sources.models import save_model

COND = presets.CONDITION
CELLS_PER_DEGREE = 500  # about 200 m


# cleaning ------------------------------------------------------------------------------

def weather_reading_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Slot and condition flags of every raw weather reading, before any filtering."""
    return weather.reading_slots(FeedTables(spark, folder).raw_weather)


def present_weather_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct present-weather text with its rain, snow and fog flags."""
    return weather.present_weather_flags(FeedTables(spark, folder).raw_weather)


def complaint_time_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validity of the start date, time and label of every raw complaint line."""
    return complaints.complaint_time_check(FeedTables(spark, folder).raw_complaints)


def encode_with_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Clean incidents encoded with a dictionary built from part of the feed (complaint
    numbers ending in an even digit); labels it lacks get -1."""
    t = FeedTables(spark, folder)
    even = t.raw_complaints.where(F.substring("cmplnt_num", -1, 1).isin("0", "2", "4", "6", "8"))
    supplied = complaints.offence_dictionary(even)
    return complaints.clean_incidents(t.raw_complaints, supplied)


# profiles ------------------------------------------------------------------------------

def value_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct clean temperature with its bucket under the truncate, floor and half-even rules."""
    return profile.value_buckets(FeedTables(spark, folder).observations)


def weather_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Clean temperature (0..100) and humidity (10..100) histograms in tens, empty buckets shown."""
    return profile.weather_histograms(FeedTables(spark, folder).observations)


def weather_flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean observations in all, and those with rain, with snow and with fog."""
    return profile.weather_flag_counts(FeedTables(spark, folder).observations)


def offence_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every dictionary code with its label and its clean incident count, zeros included."""
    t = FeedTables(spark, folder)
    return profile.offence_counts(t.dictionary, t.incidents)


def cleaning_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Data rows and clean rows of the weather and complaint feeds."""
    t = FeedTables(spark, folder)
    return profile.cleaning_row_counts(t.raw_weather, t.observations, t.raw_complaints,
                                       complaints.drop_malformed_incidents(t.raw_complaints))


def feed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many raw rows have each kind of defect, per feed."""
    t = FeedTables(spark, folder)
    return profile.feed_quality_report(t.raw_weather, t.raw_complaints)


def profile_weather_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and clean row counts, histograms and flag counts of the weather feed, in long form."""
    t = FeedTables(spark, folder)
    return profile.profile_weather(t.raw_weather, t.observations)


def profile_complaint_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Clean incidents per dictionary code plus the raw and clean row counts."""
    t = FeedTables(spark, folder)
    return profile.profile_complaints(t.raw_complaints, t.dictionary, t.incidents)


# alignment and counts ------------------------------------------------------------------

def enriched_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Clean incidents of the modelling years with the weather condition of their slot."""
    return FeedTables(spark, folder).enriched


def condition_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per exact weather condition."""
    return FeedTables(spark, folder).condition_frequency


def rollover_condition_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per condition with strict readings and slots rolled past midnight."""
    return FeedTables(spark, folder, strict=True, rollover=True).condition_frequency


def segment_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per weather condition for the overall, burglary, assault and rape segments."""
    return FeedTables(spark, folder).segment_frequency


def offence_condition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per offence code and weather condition."""
    return FeedTables(spark, folder).type_counts.select("type", *COND, F.col("n").cast("long"))


def slot_offence_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per matched slot and offence code, with the slot's condition."""
    s = FeedTables(spark, folder).slot_offence_counts
    return s.select(F.year("slot_date").alias("year"), F.month("slot_date").alias("month"),
                    F.dayofmonth("slot_date").alias("day"), "slot_minute", "type", *COND,
                    F.col("n").cast("long"))


def join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, the share of clean incidents that found a usable reading for their slot."""
    t = FeedTables(spark, folder)
    return align.join_coverage(t.segment_incidents, t.observations)


def incident_weather_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Every incident with the weather last reported before it, up to three hours earlier."""
    return FeedTables(spark, folder).incident_weather


def weather_coverage_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, how many incidents know their weather by slot and by the last reading before them."""
    t = FeedTables(spark, folder)
    return align.asof_coverage(t.incident_weather, align.join_coverage(t.segment_incidents, t.observations))


def reliable_condition_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Conditions by incidents per hour, rates of rarely seen ones drawn towards the average."""
    return hours.reliable_rates(FeedTables(spark, folder).hourly_incidents)


def condition_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Observations per weather condition and their share of all complete observations."""
    return FeedTables(spark, folder).exposure


def exposure_rarity_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Observed conditions from rarest to most common."""
    return frequency.exposure_rarity_ranking(FeedTables(spark, folder).exposure)


def exposure_adjusted_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Conditions by the incidents they would bring had they held the whole period."""
    t = FeedTables(spark, folder)
    return frequency.exposure_adjusted(t.condition_frequency, t.exposure).select(
        *COND, "freq", "observed", "share", "adjusted", "rank")


def segment_exposure_adjusted_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Exposure-adjusted incident counts ranked within each segment."""
    t = FeedTables(spark, folder)
    return frequency.exposure_adjusted(t.segment_frequency, t.exposure, by=["segment"]).select(
        "segment", *COND, "freq", "share", "adjusted", "rank")


def condition_hourly_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per observed hour of each condition, per segment."""
    t = FeedTables(spark, folder)
    return frequency.condition_hourly_rate(t.segment_frequency, t.exposure)


def condition_top_offences(spark: SparkSession, folder: str) -> DataFrame:
    """Offence codes ordered by incident count within each weather condition."""
    return frequency.top_offences(FeedTables(spark, folder).type_counts)


def marginal_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Incident totals by each single weather variable, for all offences and per offence code."""
    return frequency.marginal_frequency(FeedTables(spark, folder).type_counts)


def binned_temperature_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Incident totals in ten-degree temperature bins (floor rule)."""
    return frequency.binned_frequency(FeedTables(spark, folder).condition_frequency)


# count models ----------------------------------------------------------------------------

def segment_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows of the per-segment count model: condition, squares and frequency."""
    return FeedTables(spark, folder).training


def segment_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Intercept and seven slopes of each segment's quadratic count model."""
    return FeedTables(spark, folder).linear.coefficient_table(spark)


def segment_fit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows, incidents, training R^2 and status of each segment's count model."""
    return FeedTables(spark, folder).linear.summary_table(spark)


def condition_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted values and residuals of each segment model on its own training rows."""
    t = FeedTables(spark, folder)
    fitted = t.linear.prediction()
    return t.training.select("segment", *COND, "freq", fitted.alias("fitted")).withColumn(
        "residual", F.col("freq") - F.col("fitted"))


def ols_inference_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates, standard errors, t and p values of the overall count model."""
    t = FeedTables(spark, folder)
    fit = t.linear.fit_of("overall")
    terms = t.linear.terms
    p = len(terms)
    n = fit.rows
    est = fit.estimates
    se = tv = pv = [None] * p
    r2 = fit.r2
    adj = f_stat = None
    if fit.status == "ok" and n > p:
        info = regression.linear_inference(t.training.where(F.col("segment") == "overall"),
                                           presets.LINEAR_FEATURES)
        if info is not None:
            # MLlib lists the intercept last.
            se = [info["std_errors"][-1], *info["std_errors"][:-1]]
            tv = [info["t_values"][-1], *info["t_values"][:-1]]
            pv = [info["p_values"][-1], *info["p_values"][:-1]]
        adj = 1 - (1 - r2) * (n - 1) / (n - p)
        f_stat = (r2 / (p - 1)) / ((1 - r2) / (n - p)) if r2 < 1 else None
    fin = regression.finite_or_none
    rows = [(term, fin(e), fin(s), fin(tt), fin(pp), fin(r2) if n > p else None, fin(adj), fin(f_stat))
            for term, e, s, tt, pp in zip(terms, est, se, tv, pv)]
    schema = ("term string, estimate double, std_error double, t_value double, p_value double, "
              "r2 double, adj_r2 double, f_stat double")
    return spark.createDataFrame(rows, schema)


# incidents per hour ----------------------------------------------------------------------


def matched_weather_effects(spark: SparkSession, folder: str) -> DataFrame:
    """How rain, snow and fog change incidents per hour, against hours of the same month and
    time of day without them."""
    return hours.matched_effects(FeedTables(spark, folder).hourly_incidents)


def precinct_weather_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Each precinct's incident rate in each kind of weather against its usual rate."""
    t = FeedTables(spark, folder)
    rows = complaints.drop_malformed_incidents(t.raw_complaints, t.years).where("addr_pct_cd <> ''")
    counts = align.slot_counts(rows.withColumnRenamed("addr_pct_cd", "precinct"), "precinct")
    return hours.precinct_weather_rates(t.hours, counts)


def risk_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Whether risk percentiles foretell busy hours: models of all earlier years, checked on the next."""
    hourly = FeedTables(spark, folder).hourly_incidents
    return hours.backtest(hourly, materialise(hours.yearly_percentiles(hourly)))


def window_weighted_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per condition where each is shared over the hours in which it may have happened."""
    t = FeedTables(spark, folder, strict=True, rollover=True)
    windows = time_windows.incident_windows(complaints.drop_malformed_incidents(t.raw_complaints))
    return time_windows.window_weighted_frequency(windows, weather.complete_conditions(t.observations))


def offence_label_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every offence label with the one it stands for, where it is misspelt or written differently."""
    rows = complaints.eligible_rows(FeedTables(spark, folder).raw_complaints)
    return labels.label_repairs(rows.groupBy(F.col("ofns_desc").alias("label")).agg(F.count("*").alias("n")))


# percentiles and the risk lookup -------------------------------------------------------

def scenario_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each grid scenario's mid-rank percentile among the scores of its segment."""
    return FeedTables(spark, folder).scenario_percentiles.select(
        "segment", *COND, "score", "percentile")


def snapped_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Risk requests snapped onto the scenario grid, marked valid or not."""
    return FeedTables(spark, folder).snapped


def risk_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each request with the percentile of its snapped weather in the four segments."""
    t = FeedTables(spark, folder)
    return risk.lookup_risk(t.snapped, t.percentile_table)


def request_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid request's snapped condition scored by all four segment models."""
    t = FeedTables(spark, folder)
    snapped = regression.with_squares(t.snapped)
    return risk.score_requests(snapped, t.linear.prediction())


# splits, holdouts and tree models -------------------------------------------------------


def _both_sides(scored: DataFrame) -> DataFrame:
    """Rows and R^2 for both sides of every segment; a side without rows has 0 and null."""
    metrics = regression.side_metrics(scored, ["segment", "side"]).select("segment", "side", "rows", "r2")
    expected = scored.sparkSession.createDataFrame([(s, side) for s in presets.SEGMENTS for side in ("train", "test")],
                                                   "segment string, side string")
    return expected.join(metrics, ["segment", "side"], "left").fillna({"rows": 0})


# sketches and one-variable curves ---------------------------------------------------------

def approx_slot_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of incidents per matched hour, per weather condition."""
    return sketches.slot_total_quartiles(FeedTables(spark, folder).slot_segment_counts)


def approx_offence_days(spark: SparkSession, folder: str) -> DataFrame:
    """Per offence label its incidents and an approximate count of distinct days."""
    incidents = complaints.drop_malformed_incidents(FeedTables(spark, folder).raw_complaints)
    return sketches.distinct_days(incidents.select("slot_date", F.col("ofns_desc").alias("label")))
