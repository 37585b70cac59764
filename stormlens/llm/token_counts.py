"""Count a tokenizer's tokens from the distinct pre-tokens of a corpus."""

from collections import Counter
from collections.abc import Iterator
import json
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
import regex
from tokenizers import Tokenizer
import xxhash

from stormlens.session import stored

# How byte-level BPE cuts a text before merging: contractions, words, numbers, signs, spaces.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
COMMON_PRE_TOKENS = 1 << 18
COMMON_LENGTH = 64  # characters; longer pre-tokens are always joined, which bounds the broadcast table
FLUSH_PRE_TOKENS = 500_000
TOKEN_LIMIT = 1024


class PreTokens:
    """Cuts texts into pre-tokens; special strings are cut out first, as the tokenizer does."""

    def __init__(self, tokenizer: str):
        settings = json.loads(tokenizer)
        if settings["normalizer"] or settings["pre_tokenizer"]["type"] != "ByteLevel" or settings["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("only byte-level tokenizers without normalisation are supported")
        special = sorted((t["content"] for t in settings["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.pattern = regex.compile(PRE_TOKEN)

    def __call__(self, text: str) -> tuple[int, Counter]:
        """The number of special strings in ``text`` and how often it holds each pre-token."""
        parts = self.special.split(text)
        found = Counter(self.pattern.findall(parts[0]))
        for part in parts[1:]:
            found.update(self.pattern.findall(part))
        return len(parts) - 1, found


def pre_token_lengths(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(piece, n, n_tokens) for every distinct pre-token of ``docs`` (text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, total = PreTokens(tokenizer), Counter()
        for batch in batches:
            for text in batch.column("text"):
                total.update(cut(text.as_py() or "")[1])
                if len(total) >= FLUSH_PRE_TOKENS:
                    yield pa.record_batch([list(total), list(total.values())], ["piece", "n"])
                    total.clear()
        if total:
            yield pa.record_batch([list(total), list(total.values())], ["piece", "n"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        model = Tokenizer.from_str(tokenizer)
        for batch in batches:
            lengths = [len(e) for e in model.encode_batch_fast(batch.column("piece").to_pylist(), add_special_tokens=False)]
            yield batch.append_column("n_tokens", pa.array(lengths, pa.int64()))

    counted = docs.select("text").mapInArrow(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return counted.mapInArrow(encode, "piece string, n long, n_tokens long")


def _common(pieces: DataFrame, most: int) -> dict[str, int]:
    """The token counts of the most frequent pre-tokens of ordinary length, ``most`` at the most.

    A histogram of frequencies (a few hundred rows) tells from which frequency on they fit.
    """
    pieces = pieces.where(F.length("piece") <= COMMON_LENGTH)
    level = F.floor(F.log2("n") * 8)
    fit, least = 0, None
    for r in pieces.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        fit += r["count"]
        if fit > most:
            break
        least = r.level
    if least is None:
        return {}
    return {r.piece: r.n_tokens for r in pieces.where(level >= least).select("piece", "n_tokens").collect()}


def token_counts(docs: DataFrame, tokenizer: str, limit: int = TOKEN_LIMIT, common: int = COMMON_PRE_TOKENS) -> DataFrame:
    """Count the tokens of every row of ``docs`` (doc_id, text): doc_id, n_bytes, n_tokens, over_limit.

    ``tokenizer`` is the content of a tokenizer file in JSON. Each distinct pre-token is encoded
    once. Documents then need only their pre-token frequencies: the ``common`` most frequent
    ones, most of any text, are looked up in a broadcast table of that size; the others are
    joined by pre-token, so the vocabulary may grow without bound.

    A null text counts as empty, with 0 tokens. Repeated rows each give a row. Special strings
    in a text count as one token each. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = stored(pre_token_lengths(docs, tokenizer), "pre-tokens")
    known = spark.sparkContext.broadcast(_common(pieces, common))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, lengths = PreTokens(tokenizer), known.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                data = (text or "").encode()
                digest = xxhash.xxh3_64_intdigest(data) - (1 << 63)
                total, found = cut(text or "")
                rare = []
                for piece, n in found.items():
                    if piece in lengths:
                        total += n * lengths[piece]
                    else:
                        rare.append((doc_id, digest, piece, n, 0, 0, 0))
                # No pre-token mixes a control character with digits, so this key meets none
                # and spreads the documents' own rows.
                rows.append((doc_id, digest, f"\x00{digest}", 0, total, len(data), 1))
                rows += rare
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names) if rows else batch.slice(0, 0)

    names = ["doc_id", "digest", "piece", "n", "tokens", "n_bytes", "copies"]
    types = [pa.int64(), pa.int64(), pa.string(), *[pa.int64()] * 4]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        frequencies, "doc_id long, digest long, piece string, n long, tokens long, n_bytes long, copies long")
    counted = (rows.join(pieces.select("piece", "n_tokens"), "piece", "left")
               .groupBy("doc_id", "digest")
               .agg(F.sum(F.col("tokens") + F.col("n") * F.coalesce("n_tokens", F.lit(0))).alias("tokens"),
                    F.max("n_bytes").alias("n_bytes"), F.sum("copies").alias("copies")))
    # Rows equal in id and text were counted together; each gets its row back.
    return (counted.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select("doc_id", "n_bytes", (F.col("tokens") / F.col("copies")).cast("long").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents under the byte-level BPE in the folder TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return token_counts(spark.read.parquet(f"{folder}/documents.parquet"), file.read())
