"""Language identification with hyperdimensional letter profiles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stormlens.llm.letters import characters, is_letter, lower

DIMENSIONS = 1024
SLOT_BITS = 12  # letters 4,095 code points apart share a vector
PART = 1 << 20  # characters of a text that are held at once
UNKNOWN = "und"


def letter_vectors() -> np.ndarray:
    """A random vector of +1 and -1 for every letter; slot 0 stands for all between words."""
    return np.random.default_rng(3).choice(np.array([-1, 1], np.int8), (1 << SLOT_BITS, DIMENSIONS))


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct letter trigrams of a text and their counts; none if it has no letter."""
    grams, counts = [], []
    for start in range(0, len(text), PART):
        codes = characters(text[max(0, start - 2):start + PART])
        letters = is_letter(codes)
        slots = np.where(letters, lower(codes) % ((1 << SLOT_BITS) - 1) + 1, 0).astype(np.int64)
        slots = np.concatenate([[0], slots[letters | np.append(letters[1:], False)], [0]])
        found = (slots[:-2] << 2 * SLOT_BITS) + (slots[1:-1] << SLOT_BITS) + slots[2:]
        for each, more in zip((grams, counts), np.unique(found[found > 0], return_counts=True)):
            each.append(more)
    return (grams[0], counts[0]) if len(grams) == 1 else _summed(grams, counts)


def _summed(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    if not grams:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    distinct, at = np.unique(np.concatenate(grams), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate(counts), len(distinct))


class TrigramVectors:
    """A vector per trigram: its letters' vectors, rotated by place and multiplied.

    Vectors are remembered until they fill their space.
    """

    def __init__(self, most: int = 1 << 16):
        self.letters = [np.roll(letter_vectors(), k, axis=1) for k in (2, 1, 0)]
        self.most, self.rows, self.vectors = most, {}, np.empty((most, DIMENSIONS), np.int8)

    def of(self, grams: np.ndarray) -> np.ndarray:
        if len(grams) > self.most // 2:
            return self._bound(grams)
        keys = grams.tolist()
        new = [g for g in keys if g not in self.rows]
        if len(self.rows) + len(new) > self.most:
            self.rows, new = {}, keys
        if new:
            first = len(self.rows)
            self.vectors[first:first + len(new)] = self._bound(np.array(new))
            self.rows.update(zip(new, range(first, first + len(new))))
        return self.vectors[[self.rows[g] for g in keys]]

    def _bound(self, grams: np.ndarray) -> np.ndarray:
        low = (1 << SLOT_BITS) - 1
        a, b, c = self.letters
        return a[grams >> 2 * SLOT_BITS] * b[grams >> SLOT_BITS & low] * c[grams & low]


def bundled(grams: np.ndarray, counts: np.ndarray, vectors: TrigramVectors) -> np.ndarray:
    """The profile of a text: the sum of its trigrams' vectors."""
    total = np.zeros(DIMENSIONS, np.float64)
    for k in range(0, len(grams), 8192):
        total += counts[k:k + 8192].astype(np.float32) @ vectors.of(grams[k:k + 8192]).astype(np.float32)
    return total


def language_prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """The bundled profile, of length 1, of every language in ``labelled`` (text, lang).

    Tasks count trigrams per language and send one profile each; a profile has a fixed size,
    so the driver receives as many numbers as there are languages, whatever the corpus holds.
    """
    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, sums = TrigramVectors(), {}
        for batch in batches:
            pending = {}
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
                pending.setdefault(lang, []).append(trigrams(text.as_py()))
            for lang, found in pending.items():
                sums[lang] = sums.get(lang, 0) + bundled(*_summed(*zip(*found)), vectors)
        yield pa.record_batch([pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
                              ["lang", "profile"])

    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    summed = (rows.mapInArrow(profiles, "lang string, profile array<double>")
              .select("lang", F.posexplode("profile").alias("at", "value")).groupBy("lang", "at").agg(F.sum("value").alias("value"))
              .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("profile")))
    found = {r.lang: np.array([x.value for x in r.profile]) for r in summed.orderBy("lang").collect()}
    return {lang: p / np.linalg.norm(p) for lang, p in found.items() if p.any()}


def with_language(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with lang_pred and score, the cosine with the nearest prototype (0 if negative).

    lang_pred is ``und`` if the text is null or has no letter, and null if it has letters but no
    language was learned. Texts are read whole, in parts of bounded size; ties go to the first
    language in code point order. Columns of these names are replaced; others pass unchanged.
    """
    names, matrix = list(prototypes), np.array(list(prototypes.values())).reshape(-1, DIMENSIONS)

    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vectors = TrigramVectors()
        for column in columns:
            langs, scores = [], []
            for text in column:
                grams, counts = trigrams(text.as_py() or "")
                lang, score = (None if len(grams) else UNKNOWN), 0.0
                if len(grams) and names:
                    profile = bundled(grams, counts, vectors)
                    near = matrix @ profile / max(np.linalg.norm(profile), 1e-9)
                    lang, score = names[near.argmax()], float(min(1, max(0, near.max())))
                langs.append(lang)
                scores.append(score)
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    found = F.arrow_udf(predict, "lang string, score double")
    rows = docs.drop("lang_pred", "score").select(F.struct("*").alias("row"), found("text").alias("found"))
    return rows.select("row.*", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def held_out(remainder: int, of: int) -> Column:
    """Whether a document is kept from learning, by the checksum of its id (false without id)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % of == remainder, F.lit(False))


def in_a_language(docs: DataFrame) -> DataFrame:
    """``docs`` without those in no language, that is without text or letters; same columns."""
    found = with_language(docs.select(F.struct("*").alias("row"), "text"), language_prototypes(docs))
    return found.where(~F.col("lang_pred").eqNullSafe(F.lit(UNKNOWN))).select("row.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("held_out", held_out(2, 4))
    prototypes = language_prototypes(docs.where("NOT held_out"))
    return with_language(docs.select("doc_id", "held_out", "text"), prototypes).drop("text")
