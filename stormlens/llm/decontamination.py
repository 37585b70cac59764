"""Find benchmark questions in a corpus, also with other numbers, names and units."""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from stormlens.llm.letters import TABLE_SIZE, characters, is_digit, is_letter, is_upper, lower
from stormlens.llm.word_hashes import mixed, run_hashes, sequences
from stormlens.session import stored

WINDOW = 5
COVERAGE = 0.5  # of an item's windows that a document must hold
LEAST_LITERALS = 3  # words of a window that are no placeholders
FILTER_SIZE = 1 << 22
PART = 1 << 20

# Units that a re-parameterised question may swap.
UNITS = """cent cents centimeter centimeters cm day days dollar dollars euro euros feet foot g gallon gallons gram grams
hour hours inch inches kg kilogram kilograms kilometer kilometers km liter liters m meter meters mile miles minute minutes
ml mm month months ounce ounces pound pounds second seconds week weeks yard yards year years""".split()

NUMBER, NAME, UNIT = (np.uint64(k) for k in (11, 12, 13))
LITERAL = np.uint64(0)


LETTER, DIGIT, CAPITAL, POINT, STOP = 1, 2, 4, 8, 16


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The hash value of every character, regardless of case, and what it is."""
    codes = np.arange(TABLE_SIZE, dtype=np.uint32)
    kinds = (is_letter(codes) * LETTER + is_digit(codes) * DIGIT + is_upper(codes) * CAPITAL
             + np.isin(codes, [ord(c) for c in ".,"]) * POINT + np.isin(codes, [ord(c) for c in ".!?:\n\"“"]) * STOP)
    return mixed(lower(codes).astype(np.uint64) + np.uint64(1)), kinds.astype(np.uint8)


def _runs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of the words and numbers, and the kind of each character."""
    at = np.minimum(codes, TABLE_SIZE - 1)
    values, kinds = (table[at] for table in _tables())
    if len(codes) and codes.max() >= TABLE_SIZE:
        late = codes >= TABLE_SIZE
        values[late], kinds[late] = mixed(codes[late].astype(np.uint64) + np.uint64(1)), LETTER
    solid = kinds & (LETTER | DIGIT) > 0
    if len(codes) > 2:  # 3.5 and 3,000 are one number
        solid[1:-1] |= (kinds[1:-1] & POINT > 0) & (kinds[:-2] & kinds[2:] & DIGIT > 0)
    return *run_hashes(values, solid), kinds


_UNIT_HASHES = np.sort(np.concatenate([_runs(characters(unit))[0] for unit in UNITS]))


def template(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(tokens, values) of a text: literal words keep their hash, others become placeholders.

    Numbers, units and names turn into one token per type; ``values`` holds what stood there and
    0 for literal words. A name is a capitalised word within a sentence; several in a row are one.
    """
    hashes, starts, ends, kinds = _runs(characters(text))
    if not len(hashes):
        return hashes, hashes
    digits, capitals, stops = (np.append(0, np.cumsum(kinds & k > 0, dtype=np.int32)) for k in (DIGIT, CAPITAL, STOP))
    kind = np.full(len(hashes), LITERAL)
    inside = np.append(False, stops[starts[1:]] == stops[ends[:-1]])
    kind[inside & (kinds[starts] & CAPITAL > 0) & (capitals[ends] - capitals[starts] == 1) & (ends - starts > 1)] = NAME
    kind[_UNIT_HASHES[np.searchsorted(_UNIT_HASHES, hashes) % len(_UNIT_HASHES)] == hashes] = UNIT
    kind[digits[ends] > digits[starts]] = NUMBER
    first = np.append(True, (kind[1:] != NAME) | (kind[:-1] != NAME))
    return np.where(kind == LITERAL, hashes, kind)[first], np.where(kind == LITERAL, LITERAL, hashes)[first]


def windows(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's template windows and the values in each window's places.

    Windows with too few literal words say nothing and are left out. A text of fewer than
    WINDOW tokens is one window.
    """
    found, kept = [], []
    for start in range(0, max(1, len(text)), PART):
        # Parts overlap by more than a window of ordinary words.
        tokens, values = template(text[max(0, start - 500):start + PART])
        if len(tokens):
            size = min(WINDOW, len(tokens))
            places = np.lib.stride_tricks.sliding_window_view(values, size)
            telling = (places == 0).sum(axis=1) >= min(LEAST_LITERALS, size)
            found.append(sequences(tokens, WINDOW)[telling])
            kept.append(np.pad(places[telling], ((0, 0), (0, WINDOW - size))))
    return (np.concatenate(found), np.concatenate(kept)) if found else (np.empty(0, np.uint64), np.empty((0, WINDOW), np.uint64))


def _window_rows(rows: DataFrame, seen: np.ndarray | None = None) -> DataFrame:
    """(id, digest, hash, places) for each distinct window of ``rows`` (id, digest, text)."""
    shared = None if seen is None else rows.sparkSession.sparkContext.broadcast(seen)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, hashes, places = [], [], []
            for k, text in enumerate(batch.column("text")):
                found, values = windows(text.as_py() or "")
                if shared is not None:
                    hit = shared.value[found % np.uint64(FILTER_SIZE)]
                    found, values = found[hit], values[hit]
                at.append(np.full(len(found), k))
                hashes.append(found)
                places.append(values)
            if at:
                at, flat = pa.array(np.concatenate(at)), np.concatenate(places).view(np.int64)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(flat.ravel()), WINDOW).cast(pa.list_(pa.int64()))
                yield pa.record_batch([batch.column("id").take(at), batch.column("digest").take(at),
                                       pa.array(np.concatenate(hashes).view(np.int64)), lists], ["id", "digest", "hash", "places"])

    return rows.mapInArrow(cut, "id long, digest long, hash long, places array<long>")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Benchmark items that ``docs`` (doc_id, text) contain: doc_id, item_id, coverage, verbatim, digest.

    Items and documents are cut into windows of typed templates, which are joined by hash. An
    item is found if a document holds at least ``coverage`` of its windows and the places agree:
    most values of the item stand for one value each in the document. ``verbatim`` tells that no
    value differs. ``digest`` is the 64-bit hash of the text.

    A bit table of fixed size, whatever the benchmark's, spares windows that no item has from
    the shuffle. Case and punctuation don't matter. Null or empty texts and items match nothing.
    Repeated rows give one match. Rows without an id are reported with a null doc_id and their
    digest.
    """
    items = stored(_window_rows(benchmark.select(F.col("item_id").cast("long").alias("id"), F.lit(0).cast("long").alias("digest"), "text")
                                .where("id IS NOT NULL AND text IS NOT NULL")).dropDuplicates(["id", "hash"])
                   .select(F.col("id").alias("item_id"), "hash", F.col("places").alias("own")), "benchmark-windows")
    seen = np.zeros(FILTER_SIZE, bool)
    places = items.select(F.expr(f"hash & {FILTER_SIZE - 1}").cast("int").alias("at")).distinct().toPandas()["at"]
    seen[places.to_numpy(int)] = True

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("digest"), "text").where("text IS NOT NULL")
    hits = _window_rows(texts, seen).dropDuplicates(["id", "digest", "hash"]).join(items, "hash")
    pairs = F.filter(F.arrays_zip("own", "places"), lambda p: p["own"] != 0)
    by_item = ["id", "digest", "item_id"]
    hits = stored(hits.select(*by_item, "hash", pairs.alias("pairs")), "window-hits")
    covered = hits.groupBy(by_item).agg(F.count("*").alias("found")).join(
        items.groupBy("item_id").agg(F.count("*").alias("windows")), "item_id").where(F.col("found") >= coverage * F.col("windows"))
    swapped = (hits.select(*by_item, F.explode("pairs").alias("pair")).groupBy(*by_item, "pair.own")
               .agg((F.min("pair.places") == F.max("pair.places")).alias("agrees"),
                    (F.min(F.col("pair.places") == F.col("pair.own"))).alias("same"))
               .groupBy(by_item).agg(F.avg(F.col("agrees").cast("int")).alias("agreeing"), F.min("same").alias("verbatim")))
    joined = covered.alias("c").join(swapped.alias("s"), F.expr(" AND ".join(f"c.{k} <=> s.{k}" for k in by_item)), "left")
    return joined.where("agreeing IS NULL OR agreeing > 0.5").select(
        F.col("c.id").alias("doc_id"), "c.item_id", (F.col("found") / F.col("windows")).alias("coverage"),
        F.coalesce("verbatim", F.lit(True)).alias("verbatim"), "c.digest")


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that contain a benchmark item, in unchanged columns."""
    found = benchmark_matches(docs, benchmark).select("doc_id", "digest").distinct().alias("f")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("digest")).alias("r")
    return rows.join(found, F.expr("r.digest = f.digest AND r.row.doc_id <=> f.doc_id"), "left_anti").select("row.*")


def document_benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items in all documents."""
    return benchmark_matches(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")).drop("digest")
