"""Properties that must hold whatever the data: uniqueness, totals, shares, split stability."""

from pyspark.sql import functions as F

from stormlens import presets
from stormlens.plans import queries
from stormlens.plans.tables import FeedTables

COND = presets.CONDITION


def test_join_never_adds_rows(spark, sf001):
    t = FeedTables(spark, sf001)
    assert t.enriched.count() <= t.model_incidents.count()


def test_marginals_share_one_total(spark, sf001):
    marg = queries.marginal_frequency(spark, sf001)
    totals = {r[1] for r in marg.where(F.col("type").isNull()).groupBy("variable").agg(F.sum("freq")).collect()}
    assert totals == {queries.enriched_incidents(spark, sf001).count()}
    per_type = marg.where(F.col("type").isNotNull()).groupBy("variable", "type").agg(F.sum("freq").alias("s"))
    assert per_type.groupBy("type").agg(F.countDistinct("s").alias("k")).where("k > 1").count() == 0


def test_shares_sum_to_one(spark, sf001):
    total = queries.condition_exposure(spark, sf001).agg(F.sum("share")).first()[0]
    assert abs(total - 1) < 1e-9


def test_approximate_days_within_bound(spark, sf001):
    t = FeedTables(spark, sf001)
    exact = {r.label: r.days for r in t.incidents.groupBy("label").agg(F.countDistinct("slot_date").alias("days")).collect()}
    for r in queries.approx_offence_days(spark, sf001).collect():
        assert abs(r.days - exact[r.label]) <= 0.05 * exact[r.label] and r.days <= r.incidents


def test_quartiles_are_ordered(spark, sf001):
    q = queries.approx_slot_count_quantiles(spark, sf001)
    assert q.where("q25 > q50 OR q50 > q75").count() == 0
    total = q.agg(F.sum("slots")).first()[0]
    slots = queries.slot_offence_counts(spark, sf001).select("year", "month", "day", "slot_minute").distinct().count()
    assert total == slots
