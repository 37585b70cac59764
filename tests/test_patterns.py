"""Level shifts, near repeats and label repairs against plain versions."""

import datetime
import itertools
import math
import random
import re
import unicodedata
from collections import Counter

import numpy as np
import pytest
from stormlens.operators import labels, shifts
from stormlens.plans import queries


def cost(s, t):
    return -2 * s * math.log(s / t) if s else 0


def test_best_split_beats_every_other(spark):
    draw = random.Random(6)
    for _ in range(40):
        total = [draw.choice([0, 3, 40]) for _ in range(9)]
        events = [draw.randint(0, t) for t in total]
        splits = [[0, *c] for n in range(9) for c in itertools.combinations([k for k in range(1, 9) if total[k]], n)]

        def price(starts):
            ends = [*starts[1:], 9]
            return sum(cost(sum(events[a:b]), sum(total[a:b])) for a, b in zip(starts, ends)) + 5 * len(starts)

        found = shifts.best_split(np.array(events), np.array(total), 5)
        assert found in splits and price(found) == pytest.approx(min(map(price, splits)))


def test_planted_breaks_are_found_to_the_day(spark):
    """Made-up counts: one precinct doubles its share on a day, another keeps it."""
    draw, first = np.random.default_rng(1), datetime.date(2006, 1, 1)
    rows = []
    for k in range(1461):
        day = first + datetime.timedelta(k)
        rows += [("moved", day, int(draw.poisson(10 if k < 700 else 40))), ("steady", day, int(draw.poisson(100)))]
    periods = shifts.level_shifts(spark.createDataFrame([r for r in rows if r[2]], "precinct string, day date, n long"), "precinct", (2006, 2009)).collect()
    moved = sorted(p.first_day for p in periods if p.precinct == "moved")
    assert moved == [first, first + datetime.timedelta(700)]
    for name in ("moved", "steady"):
        mine = sorted((p for p in periods if p.precinct == name), key=lambda p: p.first_day)
        assert sum((p.last_day - p.first_day).days + 1 for p in mine) == 1461 and mine[-1].last_day == datetime.date(2009, 12, 31)
        assert sum(p.incidents for p in mine) == sum(n for who, _, n in rows if who == name)


def plain_repairs(counts):
    form = {label: " ".join(unicodedata.normalize("NFKC", label).upper().split()) for label in counts}
    rows = Counter()
    for label, n in counts.items():
        rows[form[label]] += n

    def slip(a, b):
        if len(a) == len(b):
            diff = [k for k in range(len(a)) if a[k] != b[k]]
            return len(diff) == 1 or len(diff) == 2 and diff[1] == diff[0] + 1 and a[diff[0]] == b[diff[1]] and a[diff[1]] == b[diff[0]]
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))

    def end(f):
        near = [g for g in rows if len(f) >= 8 and rows[g] >= 20 * rows[f] and slip(f, g)]
        return end(min(near, key=lambda g: (-rows[g], g))) if near else f

    found = {}
    for label, n in counts.items():
        last = end(form[label])
        repaired = min((x for x in counts if form[x] == last), key=lambda x: (-counts[x], x))
        found[label] = (n, repaired, None if repaired == label else "writing" if last == form[label] else "typo")
    return found


def test_label_repairs(spark, data_root):
    made = {"GRAND LARCENY": 100_000, "GRAND LARCNEY": 30, "GRAND LARCENYY": 4000, "GRAN LARCENYY": 9, "grand  larceny ": 50,
            "GRAND LARCENY": 3, "ROBBERY": 9000, "ROBERY": 2, "ROBBERYS": 5, "ARSON 1": 900, "ARSON 11": 20, "ＲＡＰＥ": 4, "RAPE": 4,
            "PETIT LARCENY": 50_000, "GETIT LARCENY": 2500, "GRAND CALRENY": 1, "DANGEROUS DRUGS": 400, "DNAGEROUS DRUGS": 20, "DANGERUOS DRGUS": 1, " ": 7, "AB": 1}
    counts = spark.createDataFrame(list(made.items()), "label string, n long")
    assert {r.label: tuple(r)[1:] for r in labels.label_repairs(counts).collect()} == plain_repairs(made)
    for name in ("odd", "sf0.01"):
        rows = {r.label: tuple(r)[1:] for r in queries.offence_label_repairs(spark, f"{data_root}/{name}").collect()}
        assert rows == plain_repairs({label: r[0] for label, r in rows.items()}) and len(rows) > 50
        assert all(rows[r[1]][1] == r[1] for r in rows.values())
