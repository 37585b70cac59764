"""Drop lines that a web site repeats on many of its pages."""

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stormlens.session import stored

BOILERPLATE_RATIO = 0.01  # a template may serve a small part of a large site
LEAST_PAGES = 3
BROADCAST_LINES = 1 << 24
SHORT_BYTES = 20  # shorter lines, such as single words, also repeat by chance
SHORT_RATIO = 0.2

# Tags that end a line when a page is read as text.
BLOCK_TAGS = "address|article|aside|blockquote|body|br|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul"


def page_lines(html: Column) -> Column:
    """The visible lines of a page: scripts, styles, comments and tags go, block tags end lines."""
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", "")
    text = F.regexp_replace(text, rf"(?i)</?(?:{BLOCK_TAGS})\b[^>]*>", "\n")
    text = F.regexp_replace(text, r"<[a-zA-Z/!][^>]*>", "")
    return F.filter(F.transform(F.split(text, r"\n"), F.trim), lambda line: line != "")


def _line_hash(line: Column) -> Column:
    """63 bits of hash, and a last bit that is 1 for short lines."""
    short = (F.octet_length(line) < SHORT_BYTES).cast("long")
    return F.xxhash64(line).bitwiseAND(F.lit(-2)).bitwiseOR(short)


def without_boilerplate(pages: DataFrame, ratio: float = BOILERPLATE_RATIO,
                        least_pages: int = LEAST_PAGES, broadcast_lines: int = BROADCAST_LINES) -> DataFrame:
    """Clean ``pages`` (page_id, host, lines): page_id, host, n_lines, n_dropped, text.

    A line goes if more than ``ratio`` of its host's pages contain it, on at least
    ``least_pages`` pages; a line under SHORT_BYTES must be on more than SHORT_RATIO of them. A
    line that stands only on copies of one page stays, as it is that page's own text. A host has
    at most (lines per page / ratio) lines that go, however many pages it has, so they fit into
    one array per host. Up to ``broadcast_lines`` such lines in all are sent to every task, so that
    pages stay where they are; more are joined by host, which adaptive execution splits for a
    dominant one. Lines are never regrouped into pages.

    Null lines count as none and such pages give an empty text. Pages without a host stay as
    they are. Rows that repeat a page count as pages of their own. Lines are compared by hash
    within a host.
    """
    rows = pages.select("page_id", "host", F.coalesce("lines", F.array().cast("array<string>")).alias("lines"))
    known = rows.where(F.col("host").isNotNull())
    totals = known.groupBy("host").agg(F.count("*").alias("pages"))
    hashes = F.array_distinct(F.transform("lines", _line_hash))
    least_share = F.when(F.col("line").bitwiseAND(F.lit(1)) == 1, max(ratio, SHORT_RATIO)).otherwise(ratio)
    common = (known.select("host", F.hash("lines").alias("page"), F.explode(hashes).alias("line"))
              .groupBy("host", "line").agg(F.count("*").alias("containing"), F.min("page").alias("a"), F.max("page").alias("b"))
              .where((F.col("containing") >= least_pages) & (F.col("a") < F.col("b")))
              .join(totals, "host").where(F.col("containing") > least_share * F.col("pages"))
              .groupBy("host").agg(F.collect_set("line").alias("common")))
    common = stored(common, "common-lines")
    if (common.agg(F.sum(F.size("common"))).first()[0] or 0) <= broadcast_lines:
        common = F.broadcast(common)
    found = rows.join(common, "host", "left").withColumn("found", F.array_intersect(hashes, "common"))
    kept = F.when(F.coalesce(F.size("found"), F.lit(0)) == 0, F.col("lines")).otherwise(
        F.filter("lines", lambda line: ~F.array_contains("found", _line_hash(line))))
    return (found.withColumn("kept", kept)
            .select("page_id", "host", F.size("lines").alias("n_lines"),
                    (F.size("lines") - F.size("kept")).alias("n_dropped"), F.array_join("kept", "\n").alias("text")))


def clean_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All web pages as text without the lines their sites repeat."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return without_boilerplate(pages.select("page_id", F.when(host != "", host).alias("host"),
                                            page_lines(F.col("html")).alias("lines")))
