"""Importance resampling against a plain version of it."""

from collections import Counter
import hashlib
import math
import random
import re
from zlib import crc32

import pytest

from stormlens.llm.resampling import resampled, threshold

DOCS = "doc_id long, text string, score string"


def runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(" ".join(words[k:k + n]).encode()) % 10_000 for n in (1, 2, 3) for k in range(len(words) - n + 1)]


def plain(docs, target, percent, least):
    s, t = (Counter(b for text in texts for b in runs(text)[1]) for texts in ([d[1] for d in docs], target))
    S, T = sum(s.values()), sum(t.values())
    rows = []
    for doc_id, text, _ in docs:
        n, found = runs(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000)))) for b in found)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append((n >= least, doc_id, len(found), weight, score))
    able = sorted((r for r in rows if r[0]), key=lambda r: (-r[4], math.inf if r[1] is None else r[1]))
    drawn = able[:len(able) * percent // 100]
    return sorted(((*r[1:], None) for r in rows if r not in drawn), key=str), [(*r[1:], k) for k, r in enumerate(drawn, 1)]


def test_draw_equals_plain_version(spark):
    draw = random.Random(5)
    words = ["rain", "Snow", "fog", "élan", "x1", "the", "of", "STREET", "ünd", "a_b"]
    docs = [(k * 7 - 300, " ".join(draw.choices(words, k=draw.randrange(0, 40))), "clash") for k in range(400)]
    docs += [(None, "snow fog " * 30, None), (9001, None, None), (9002, "", None), (9003, "-- !", None), (2**62, "fog snow rain " * 20_000, None)]
    target = ["snow fog snow", "The fog, the snow", None]
    found = resampled(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(t,) for t in target], "text string"), 25, 20).collect()
    rest, drawn = plain(docs, target, 25, 20)
    assert sorted((tuple(r) for r in found if r.rank is None), key=str) == rest
    assert sorted((tuple(r) for r in found if r.rank), key=lambda r: r[-1]) == drawn and len(drawn) > 40


def test_equal_rows_are_drawn_to_the_exact_number(spark):
    docs = spark.createDataFrame([(1, "one two three", None)] * 10, DOCS)
    none = docs.select("text").limit(0)
    assert sorted(r.rank or 0 for r in resampled(docs, none, 50, 1).collect()) == [0] * 5 + [1, 2, 3, 4, 5]
    assert {r.rank for r in resampled(docs, none, 50, 4).collect()} == {None}
    assert resampled(docs.limit(0), none).count() == 0


@pytest.mark.parametrize("largest", [True, False])
def test_threshold_finds_the_value_of_a_place(spark, largest):
    draw = random.Random(2)
    values = [draw.choice([draw.randrange(-9, 9), draw.randrange(-2**62, 2**62), 5]) for _ in range(300)]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    ordered = sorted(values, reverse=largest)
    for wanted in (1, 77, 150, 300):
        value = ordered[wanted - 1]
        assert threshold(rows, "v", wanted, largest) == (value, wanted - ordered.index(value))
