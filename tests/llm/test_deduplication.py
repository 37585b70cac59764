"""Exact and near duplicates, lines of web sites, and components, against brute force."""

from collections import Counter
from hashlib import sha256
from itertools import combinations
import random

import pytest
from pyspark.sql import functions as F

from stormlens.llm.components import connected_components
from stormlens.llm.exact_dedup import exact_copies
from stormlens.llm import near_dedup
from stormlens.llm.line_dedup import page_lines, without_boilerplate

DOCS = "doc_id long, text string"
ODD_TEXTS = [(1, "a b c"), (2, "a b c"), (3, None), (4, ""), (5, "A B C"), (6, " a b c"), (7, "é " * 5000), (8, "é " * 5000),
             (None, "a b c"), (9, "x"), (9, "x"), (9, "y"), (None, "alone")]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
@pytest.mark.parametrize("weak", [False, True])
def test_exact_copies_of_odd_texts(spark, keep, weak):
    docs = spark.createDataFrame(ODD_TEXTS, DOCS).withColumn("keep_id", F.lit("clash")).withColumn("hash", F.lit(0))
    options = {"content_hash": lambda text: F.lit(b"same")} if weak else {}
    rows = exact_copies(docs, keep, **options).collect()
    groups = {}
    for doc_id, text in ODD_TEXTS:
        groups.setdefault(text or "", []).append(doc_id)
    pick = min if keep == "smallest" else max
    expected = []
    for doc_id, text in ODD_TEXTS:
        ids = groups[text or ""]
        stays = pick((i for i in ids if i is not None), default=None)
        expected.append((doc_id, stays, len(ids), doc_id == stays, sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)


def test_exact_copies_of_nothing(spark):
    assert exact_copies(spark.createDataFrame([], DOCS)).collect() == []


def brute_components(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if (label[a], label[b]) != (low, low):
                label[a] = label[b] = low
                changed = True
    return label


def test_components_of_chains_stars_and_loops(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    links = chain + [(7, k) for k in range(8, 60)] + [(5, 5), (3, 2), (2, 3), (2, 1)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = brute_components({n for link in links for n in link}, links)
    del expected[5]  # a node tied to itself only has no link
    assert found == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def near_texts():
    """Made up: families of edited copies around random texts, and odd rows."""
    draw = random.Random(5)
    texts = []
    for _ in range(12):
        base = [f"w{draw.randrange(400)}" for _ in range(draw.randrange(20, 120))]
        for _ in range(draw.randrange(1, 12)):
            copy = list(base)
            for _ in range(draw.randrange(0, 9)):
                copy[draw.randrange(len(copy))] = f"v{draw.randrange(400)}"
            texts.append(" ".join(copy))
    texts += [None, "", "  \n", "one", "ONE", "one two", "one\ttwo ", "one two three"]
    return [(k, t) for k, t in enumerate(texts, 10)] + [(None, texts[0]), (10, texts[0]), (11, texts[-1])]


def expected_groups(rows, words):
    sets = []
    for doc_id, text in rows:
        w = (text or "").encode().lower().split()
        sets.append((doc_id, {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()))
    links = [(a, b) for (a, s), (b, t) in combinations(sets, 2)
             if a is not None and b is not None and s and t and 100 * len(s & t) >= 80 * len(s | t)]
    label = brute_components({d for d, _ in sets if d is not None}, links)
    return sorted(((d, len(s), label.get(d), label.get(d) == d) for d, s in sets), key=str)


@pytest.mark.parametrize("words,block", [(2, 1_000_000), (5, 1_000_000), (2, 100)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, words, block):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block)  # small blocks: groups are cut up
    rows = near_texts()
    docs = spark.createDataFrame(rows, DOCS).withColumn("component_id", F.lit("clash"))
    found = sorted(map(tuple, near_dedup.near_duplicates(docs, words).collect()), key=str)
    assert found == expected_groups(rows, words)


def test_near_duplicates_are_dropped_with_columns_kept(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", "x"), (2, "A b c d e f", "y"), (None, None, "z")], DOCS + ", kept string")
    assert sorted(map(tuple, near_dedup.without_near_duplicates(docs).collect()), key=str) == [(1, "a b c d e f", "x"), (None, None, "z")]
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_lines_of_most_pages_of_a_site_go(spark):
    pages = [(k, "a.example", ["menu", f"own {k}", "menu"]) for k in range(8)]
    pages += [(k, "b.example", ["menu", "rare"]) for k in range(10, 12)] + [(20, None, ["menu"]), (21, "a.example", None), (21, "a.example", [])]
    schema = "page_id long, host string, lines array<string>"
    rows = {(r.page_id, r.n_lines, r.n_dropped, r.text) for r in without_boilerplate(spark.createDataFrame(pages, schema), 0.5, 3).collect()}
    expected = {(k, 3, 2, f"own {k}") for k in range(8)} | {(10, 2, 0, "menu\nrare"), (11, 2, 0, "menu\nrare"), (20, 1, 0, "menu"), (21, 0, 0, "")}
    assert rows == expected
    assert without_boilerplate(spark.createDataFrame([], schema)).count() == 0


def test_lines_of_each_template_of_a_large_site_go(spark):
    def lines(k):  # twelve templates; one page in ten has a line of one common word
        return [f"Footer of all pages in section {k % 12}", f"the own text of page number {k}"] + ["the"] * (k % 10 == 0)

    copied = ["An article that has six addresses", "and its second and last line"]
    pages = [(k, "a.example", lines(k)) for k in range(3000)] + [(k, "a.example", copied) for k in range(3000, 3006)]
    found = {r.page_id: r.text for r in without_boilerplate(spark.createDataFrame(pages, "page_id long, host string, lines array<string>")).collect()}
    assert found == {k: "\n".join(own[1:] if k < 3000 else own) for k, _, own in pages}


@pytest.mark.parametrize("broadcast_lines", [1 << 24, 0])
def test_the_share_of_a_sites_pages_decides(spark, broadcast_lines):
    """Made-up sites of 1,000, 40 and 2 pages against a plain count of pages per line."""
    draw, pages = random.Random(9), []
    for host, size in (("large", 1000), ("small", 40), ("tiny", 2)):
        places = {f"line {n} of the site that stands on a few pages": set(draw.sample(range(size), min(n, size))) for n in (1, 2, 3, 5, 9, 10, 11, 30)}
        places |= {f"word {n}": set(draw.sample(range(size), min(n, size))) for n in (3, 30, 300)}
        pages += [(len(pages) + k, host, [f"the own text of page {k} on {host}", *[line for line, on in places.items() if k in on] * 2]) for k in range(size)]
    pages.append((5000, "large", ["a page with one very long line " * 50_000, "line 30 of the site that stands on a few pages"]))
    containing, sizes = Counter((host, line) for _, host, lines in pages for line in set(lines)), Counter(host for _, host, _ in pages)

    def stays(host, line):
        n, least = containing[host, line], 0.2 if len(line) < 20 else 0.01
        return n < 3 or n <= least * sizes[host]

    found = without_boilerplate(spark.createDataFrame(pages, "page_id long, host string, lines array<string>"), broadcast_lines=broadcast_lines)
    assert {r.page_id: r.text for r in found.collect()} == {k: "\n".join(line for line in lines if stays(host, line)) for k, host, lines in pages}
    assert stays("large", "line 5 of the site that stands on a few pages") and not stays("small", "line 5 of the site that stands on a few pages")


def test_page_lines_leave_out_markup(spark):
    html = '<html><style>p{}</style><script>var t="</p>";</script><h1>Title</h1><p>One <b>two</b><br>three<!-- <p>no -->\n</p>1 < 2</html>'
    row = spark.createDataFrame([(html,), (None,)], "html string").select(page_lines(F.col("html"))).collect()
    assert row[0][0] == ["Title", "One two", "three", "1 < 2"]
    assert row[1][0] is None
