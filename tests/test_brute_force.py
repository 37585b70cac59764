"""Queries without a SQL statement, checked against plain Python recomputations."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from stormlens import presets
from stormlens.plans import queries

COND = presets.CONDITION


def python_percentiles(scores):
    """Mid-rank percentile of each truncated score, computed by brute force per segment."""
    by_seg = defaultdict(list)
    for r in scores:
        by_seg[r.segment].append(r)
    out = {}
    for seg, rows in by_seg.items():
        trunc = [None if r.prediction is None else int(r.prediction) for r in rows]
        n = len(rows)
        for r, s in zip(rows, trunc):
            key = (seg, *[getattr(r, c) for c in COND])
            if s is None:
                out[key] = None
                continue
            below = sum(1 for t in trunc if t is not None and t < s)
            equal = sum(1 for t in trunc if t == s)
            out[key] = round((below + 0.5 * equal) / n * 100, 2)
    return out


def test_quartiles_within_rank_error(spark, sf001):
    per_slot = (queries.slot_offence_counts(spark, sf001)
                .groupBy("year", "month", "day", "slot_minute", *COND).agg(F.sum("n").alias("t")).collect())
    values = defaultdict(list)
    for r in per_slot:
        values[tuple(getattr(r, c) for c in COND)].append(r.t)
    for r in queries.approx_slot_count_quantiles(spark, sf001).collect():
        v = sorted(values[tuple(getattr(r, c) for c in COND)])
        assert r.slots == len(v)
        for q, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            lo = sum(1 for x in v if x < got)
            hi = sum(1 for x in v if x <= got)
            target = q * len(v)
            assert lo - 0.01 * len(v) - 1 <= target <= hi + 0.01 * len(v) + 1
