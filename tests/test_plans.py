"""Physical plans stay JVM-side and never window or broadcast unbounded incident rows."""

import pytest
from stormlens.plans import queries

NAMES = ["enriched_incidents", "condition_frequency", "segment_frequency", "exposure_adjusted_ranking",
         "risk_lookup", "request_scores", "join_coverage", "approx_slot_count_quantiles", "marginal_frequency"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_no_python_evaluation(spark, sf0001, name):
    text = plan_text(getattr(queries, name)(spark, sf0001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_incidents_are_not_shuffled_for_enrichment(spark, sf0001):
    text = plan_text(queries.enriched_incidents(spark, sf0001))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_counts_are_aggregated_before_the_join(spark, sf0001):
    # the only join input from the complaint side is the per-(slot, type) aggregate
    df = queries.condition_frequency(spark, sf0001)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.index("Join Inner")
    assert "Aggregate [slot_date" in optimized[join_at:]


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(queries.condition_frequency(spark, sf0001))
    assert "ReadSchema: struct<cmplnt_fr_dt:string,cmplnt_fr_tm:string,ofns_desc:string>" in text
