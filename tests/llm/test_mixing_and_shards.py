"""Source mixing and shard placement."""

from collections import Counter
import re

import pytest
from pyspark.sql import functions as F

from stormlens.llm.mixing import mix_decisions, mixed
from stormlens.llm.sharding import lookup_table, with_shard, write_shards

DOCS = "doc_id long, text string, source string"


def shared_out(sizes, weights=(5, 2, 1), cap=3):
    """Targets by sharing again and again what exceeds the cap."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % 3] for k, s in enumerate(order)}
    target, free, rest = {}, set(order), float(sum(sizes.values()))
    while free:
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > cap * sizes[s]}
        if not over:
            return target | share
        for s in over:
            target[s] = float(cap * sizes[s])
            rest -= target[s]
        free -= over
    return target


def texts(count, words, source, first):
    return [(first + k, " ".join(["w"] * words), source) for k in range(count)]


def test_sources_reach_their_targets(spark):
    rows = (texts(40, 5, "a", 0) + texts(3000, 4, "b", 1000) + texts(900, 10, "B", 5000) + texts(500, 3, None, 9000)
            + texts(600, 7, "", 20000) + [(30000, None, "empty"), (30001, "", "empty"), (None, "x y", "b"), (1000, "w w w w", "b")])
    docs = spark.createDataFrame(rows, DOCS).withColumn("target", F.lit("clash")).withColumn("size", F.lit(1))
    found = mix_decisions(docs).collect()
    sizes, taken, target = Counter(), Counter(), {}
    by_id = {r[0]: r[2] for r in rows}
    for doc_id, text, source in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    for r in found:
        source = by_id[r.doc_id]
        taken[source] += r.taken
        target[source] = r.target
        assert r.source_size == sizes[source] and r.taken <= 3 * r.size
    assert len(found) == len(rows)
    assert target == pytest.approx(shared_out(sizes))
    for source, wanted in target.items():
        assert abs(taken[source] - wanted) <= 10
    assert sorted(map(tuple, mix_decisions(docs.repartition(7)).collect()), key=str) == sorted(map(tuple, found), key=str)


def test_the_mix_repeats_rows_as_decided(spark):
    docs = spark.createDataFrame(texts(50, 5, "a", 0) + texts(500, 5, "b", 100), DOCS).withColumn("copies", F.lit("kept"))
    out = mixed(docs)
    assert out.columns == docs.columns
    copies = {r.doc_id: r.copies for r in mix_decisions(docs).collect() if r.copies}
    assert Counter(r.doc_id for r in out.collect()) == copies
    assert mix_decisions(docs.limit(0)).count() == mixed(docs.limit(0)).count() == 0


def test_lookup_table_is_even_and_stable():
    names = [f"s{k}" for k in range(10)]
    table = lookup_table(names, 1009)
    shares = Counter(table).values()
    assert max(shares) - min(shares) <= 1 and len(table) == 1009
    fewer = lookup_table(names[:-1], 1009)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 9)
    assert moved < 0.3 * 1009
    with pytest.raises(ValueError):
        lookup_table([], 7)


def test_every_row_gets_one_shard(spark, scratch_dir):
    docs = spark.createDataFrame([(k % 900, "t", None) for k in range(1000)] + [(None, f"t{k}", "s") for k in range(50)] + [(None, None, "s")], DOCS)
    placed = with_shard(docs.withColumn("slot", F.lit("kept")).withColumn("shard", F.lit("old")), shards=8)
    assert placed.columns == ["doc_id", "text", "source", "slot", "shard"]
    rows = placed.collect()
    assert len(rows) == 1051 and {r.shard for r in rows} == set(range(8))
    assert len({(r.doc_id, r.shard) for r in rows if r.doc_id is not None}) == 900
    assert len({r.shard for r in rows if r.doc_id is None}) > 1
    write_shards(placed, f"{scratch_dir}/shards")
    assert spark.read.parquet(f"{scratch_dir}/shards").count() == 1051
    assert with_shard(docs.limit(0)).count() == 0
