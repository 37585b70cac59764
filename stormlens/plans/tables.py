"""The shared intermediate tables of the analysis, derived lazily from the raw feeds.

One ``FeedTables`` per job: each property builds its DataFrame once and later uses share
the same plan, so Spark can reuse exchanges within a query.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, functions as F

from stormlens import presets
from stormlens.functions.timeparse import roll_over_midnight
from stormlens.operators import align, complaints, frequency, grid, hours, regression, risk, weather
from stormlens.session import materialise
from stormlens.sources.feeds import FeedPaths, read_complaint_feed, read_risk_requests, read_weather_feed


class FeedTables:
    def __init__(self, spark: SparkSession, folder: str, strict=False, rollover=False,
                 years=presets.YEAR_RANGE):
        self.spark = spark
        self.paths = FeedPaths(folder)
        self.strict, self.rollover, self.years = strict, rollover, years

    # raw feeds -----------------------------------------------------------------------
    @cached_property
    def raw_weather(self) -> DataFrame:
        return read_weather_feed(self.spark, self.paths.weather)

    @cached_property
    def raw_complaints(self) -> DataFrame:
        return read_complaint_feed(self.spark, self.paths.complaints)

    @cached_property
    def requests(self) -> DataFrame:
        return read_risk_requests(self.spark, self.paths.requests)

    # clean tables ----------------------------------------------------------------------
    @cached_property
    def observations(self) -> DataFrame:
        """Clean observations, kept once computed: queries read them both as the join side and
        for exposure. The table is bounded by time (one row per station-hour)."""
        return materialise(weather.clean_observations(self.raw_weather, strict=self.strict, rollover=self.rollover))

    @cached_property
    def dictionary(self) -> DataFrame:
        return complaints.offence_dictionary(self.raw_complaints)

    @cached_property
    def incidents(self) -> DataFrame:
        """Clean incidents with their label, all years."""
        df = complaints.clean_incidents(self.raw_complaints, self.dictionary, keep_label=True)
        return self._rolled(df) if self.rollover else df

    @staticmethod
    def _rolled(df: DataFrame) -> DataFrame:
        d, m = roll_over_midnight(F.col("slot_date"), F.col("slot_minute"))
        return df.withColumns({"slot_date": d, "slot_minute": m})

    @cached_property
    def _year_incidents(self) -> DataFrame:
        """Clean incidents whose date year is in the modelling range, before any rollover;
        with rollover the year before is kept too, since its last half hour may roll in."""
        lo, hi = self.years
        return complaints.clean_incidents(self.raw_complaints, self.dictionary, keep_label=True,
                                          years=(lo - 1 if self.rollover else lo, hi))

    @cached_property
    def model_incidents(self) -> DataFrame:
        """Clean incidents within the modelling years (after any rollover)."""
        if self.rollover:
            return complaints.filter_years(self._rolled(self._year_incidents), *self.years)
        return self._year_incidents

    @cached_property
    def segment_incidents(self) -> DataFrame:
        """Slot and named segment of every clean incident in the modelling years, before any
        rollover. Segments are exact labels, so no dictionary is built for them."""
        lo, hi = self.years
        rows = complaints.drop_malformed_incidents(self.raw_complaints, (lo - 1 if self.rollover else lo, hi))
        return rows.select(*align.SLOT, frequency.segment_of_label("ofns_desc").alias("segment"))

    @cached_property
    def incident_weather(self) -> DataFrame:
        """Incidents of the modelling years with the last reading made before them."""
        readings = weather.one_per_time(weather.usable_readings(self.raw_weather, strict=True))
        return align.latest_reading(complaints.started_incidents(self.raw_complaints, self.years), readings)

    # aligned tables --------------------------------------------------------------------
    @cached_property
    def enriched(self) -> DataFrame:
        return align.enriched_incidents(self.model_incidents, self.observations)

    @cached_property
    def slot_offence_counts(self) -> DataFrame:
        """Incidents per slot and offence code with the slot's condition."""
        return self._matched_counts(self._year_incidents.select(*align.SLOT, "type"), "type")

    @cached_property
    def slot_segment_counts(self) -> DataFrame:
        """Incidents per slot and named segment (null: none) with the slot's condition."""
        return self._matched_counts(self.segment_incidents, "segment")

    def _matched_counts(self, incidents: DataFrame, by: str) -> DataFrame:
        """Counts per slot and ``by``. With rollover the slots are moved after counting, on the
        per-slot aggregate rather than on every row."""
        if not self.rollover:
            return align.matched_slot_counts(incidents, self.observations, by)
        # Materialised so the year test on the moved slot runs on this bounded aggregate:
        # a filter on grouping keys would otherwise be pushed below the aggregation.
        counts = materialise(align.slot_counts(incidents, by))
        rolled = complaints.filter_years(self._rolled(counts), *self.years)
        merged = rolled.groupBy(*align.SLOT, by).agg(F.sum("n").alias("n"))
        return align.attach_conditions(merged, self.observations).select(
            *align.SLOT, by, *presets.CONDITION, "n")

    @cached_property
    def type_counts(self) -> DataFrame:
        return frequency.offence_condition_counts(self.slot_offence_counts)

    @cached_property
    def condition_frequency(self) -> DataFrame:
        return frequency.condition_frequency(self.slot_segment_counts)

    @cached_property
    def segment_frequency(self) -> DataFrame:
        return frequency.segment_frequency(self.slot_segment_counts)

    @cached_property
    def exposure(self) -> DataFrame:
        return frequency.condition_exposure(self.observations)

    @cached_property
    def hours(self) -> DataFrame:
        """Complete observations of the modelling years."""
        return complaints.filter_years(weather.complete_conditions(self.observations), *self.years)

    @cached_property
    def hourly_incidents(self) -> DataFrame:
        """Every hour with its incidents per segment, computed once: bounded by time."""
        return materialise(hours.hourly_incidents(self.hours, align.slot_counts(self.segment_incidents, "segment")))

    # models ----------------------------------------------------------------------------
    @cached_property
    def training(self) -> DataFrame:
        """Per-segment training rows of the count model, materialised once: every fit,
        score and residual below reads this small table instead of the feeds."""
        df = regression.with_squares(self.segment_frequency).select(
            "segment", *presets.CONDITION, "temp2", "humidity2", "freq")
        return materialise(df)

    @cached_property
    def linear(self) -> regression.LeastSquares:
        return regression.fit_least_squares(self.training, presets.LINEAR_FEATURES, "freq", ["segment"],
                                            groups=presets.SEGMENTS)

    def grid_scores(self, model=None) -> DataFrame:
        model = model or self.linear
        g = grid.scenario_grid(self.spark).withColumn(
            "segment", F.explode(F.array(*[F.lit(s) for s in presets.SEGMENTS])))
        g = regression.with_squares(g)
        return g.select("segment", *presets.CONDITION, model.prediction().alias("prediction"))

    @cached_property
    def scenario_percentiles(self) -> DataFrame:
        return risk.midrank_percentile(self.grid_scores(), ["segment"], "prediction")

    @cached_property
    def percentile_table(self) -> DataFrame:
        return risk.percentile_table(self.scenario_percentiles)

    @cached_property
    def snapped(self) -> DataFrame:
        return risk.snap_requests(self.requests)
