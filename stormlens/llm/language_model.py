"""Interpolated modified Kneser-Ney language model of word pairs."""

from collections.abc import Iterator
from functools import lru_cache
import os
import tempfile
import uuid

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession, functions as F

from stormlens.llm.language import held_out
from stormlens.llm.word_hashes import mixed, texts, word_hashes
from stormlens.session import scratch_folder, stored

BEGIN, END = np.uint64(1), np.uint64(2)
FLUSH_TOKENS = 2_000_000
HELD_PAIRS = 3_000_000
SHARD_ROWS = 1_000_000
SHARD_BYTES = 1 << 24  # of text whose pairs one task holds
BLOCK_PAIRS = 1 << 15  # so that two bytes can name every hash of a block
BLOCK = ["hashes", "contexts", "runs", "words", "n"]
FACTS = ["pairs", "repeats", "twice", "often"]
PART_TOKENS = 500_000


def _pair_key(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A hash per pair."""
    return mixed(contexts * np.uint64(0x9E3779B97F4A7C15) + words)


def _summed(contexts: np.ndarray, words: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each pair once, with the sum of its counts."""
    keys = _pair_key(contexts, words)
    order = np.argsort(keys)
    starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
    return contexts[order[starts]], words[order[starts]], np.add.reduceat(n[order], starts)


def _packed(contexts: np.ndarray, words: np.ndarray, n: np.ndarray) -> tuple[bytes, bytes, bytes, bytes, bytes]:
    """Up to BLOCK_PAIRS pairs, sorted by context, as bytes.

    Each hash is there once. Pairs name it by two bytes, and each context says how many pairs it has.
    """
    starts = np.flatnonzero(np.diff(contexts, prepend=~contexts[:1]))
    hashes, codes = np.unique(np.concatenate([contexts[starts], words]), return_inverse=True)
    codes = codes.astype(np.uint16)
    runs = np.diff(starts, append=len(contexts)).astype(np.uint16)
    return tuple(x.tobytes() for x in (hashes, codes[:len(starts)], runs, codes[len(starts):], n))


def _unpacked(hashes: bytes, contexts: bytes, runs: bytes, words: bytes, n: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs that ``_packed`` turned into bytes."""
    known = np.frombuffer(hashes, np.uint64)
    contexts, runs, words = (np.frombuffer(x, np.uint16) for x in (contexts, runs, words))
    return np.repeat(known[contexts], runs), known[words], np.frombuffer(n, np.int64)


def pair_blocks(docs: DataFrame, shards: int) -> DataFrame:
    """Blocks of counted pairs of successive words, with begin and end marks; one partition per shard.

    Tasks count pairs before they shuffle them, so a frequent pair is in one block per task.
    Shards, a power of two, are equal ranges of the pairs' hashes.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent(contexts: np.ndarray, words: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
            edges = _edges(_pair_key(contexts, words), shards)  # pairs come in the order of their keys
            for shard, (start, stop) in enumerate(zip(edges, edges[1:])):
                order = start + np.argsort(contexts[start:stop])
                for k in range(0, len(order), BLOCK_PAIRS):
                    at = order[k:k + BLOCK_PAIRS]
                    yield pa.record_batch([pa.array([shard], pa.int32()), *([x] for x in _packed(contexts[at], words[at], n[at]))], ["shard", *BLOCK])

        held, tokens, counted = [], 0, None
        for batch in batches:
            for text in texts(batch.column("text")):
                words = np.append(word_hashes(text), END)
                held.append((np.append(BEGIN, words[:-1]), words, np.ones(len(words), np.int64)))
                tokens += len(words)
                if tokens >= FLUSH_TOKENS:
                    counted = _summed(*map(np.concatenate, zip(*held, *([counted] if counted else []))))
                    held, tokens = [], 0
                    if len(counted[0]) >= HELD_PAIRS:
                        yield from sent(*counted)
                        counted = None
        if held or counted:
            yield from sent(*_summed(*map(np.concatenate, zip(*held, *([counted] if counted else [])))))

    return (docs.select("text").mapInArrow(count, "shard int, " + ", ".join(f"{name} binary" for name in BLOCK))
            .repartitionById(shards, "shard"))


def _edges(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each of ``shards`` equal ranges of hashes starts in sorted ``keys``, and the end."""
    return np.searchsorted(keys >> np.uint64(32), np.arange(shards + 1, dtype=np.uint64) * np.uint64((1 << 32) // shards))


def _discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and 3 or more, from how many counts are 1, 2, 3 and 4."""
    if not n1 or not n2 or not n3:
        return np.array([0, 0.5, 0.75, 1.0])  # too little text to estimate from
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 0.99, 1.99, 2.99])


class LanguageModel:
    """A trained model: a few numbers and the places of its hash arrays in a shared folder.

    There is a set of arrays for words, contexts and pairs each. Shards hold equal ranges of
    hashes, sorted. Workers map them into memory, so executors on a machine share one copy.
    Pairs, by far the most, have one value only: their count.
    """

    def __init__(self, tokens: int, distinct: int, pairs: int, pair_discounts: np.ndarray, word_discounts: np.ndarray,
                 unseen: float, files: dict[str, list[str | None]]):
        self.tokens, self.distinct, self.pairs = tokens, distinct, pairs
        self.pair_discounts, self.word_discounts, self.unseen = pair_discounts, word_discounts, unseen
        self.files = files

    def find(self, kind: str, keys: np.ndarray) -> np.ndarray:
        """Two values per key (for pairs the second is 0), 0 where the model has none."""
        shards = self.files[kind]
        found = np.zeros((2, len(keys)))
        distinct, at = np.unique(keys, return_inverse=True)
        values = np.zeros((2, len(distinct)))
        edges = _edges(distinct, len(shards))
        for shard, start, stop in zip(shards, edges, edges[1:]):
            if shard and start < stop:
                known, *facts = (_mapped(f"{shard}-{part}.npy") for part in ("keys", "first", "second")[:2 if kind == "pairs" else 3])
                place = np.minimum(np.searchsorted(known, distinct[start:stop]), len(known) - 1)
                hit = known[place] == distinct[start:stop]
                for row, fact in zip(values, facts):
                    row[start:stop] = fact[place] * hit
        np.take(values, at, axis=1, out=found)
        return found

    def token_scores(self, contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token: its training count, log10 of the smoothed word frequency, log10 of the model."""
        counts, preceding = self.find("words", words)
        totals, stored_share = self.find("contexts", contexts)
        pairs, _ = self.find("pairs", _pair_key(contexts, words))
        base = np.log10((counts + 0.5) / (self.tokens + 0.5 * (self.distinct + 1)))
        lower = ((preceding - self.word_discounts[np.minimum(preceding, 3).astype(int)]) / max(self.pairs, 1)
                 + self.unseen / (self.distinct + 1))
        own = (pairs - self.pair_discounts[np.minimum(pairs, 3).astype(int)]) / np.maximum(totals, 1)
        return counts, base, np.log10(own + (1 - stored_share) * lower)


@lru_cache(maxsize=None)
def _mapped(address: str) -> np.ndarray:
    """An array of a model, mapped into memory; from a remote store through a local copy."""
    files, path = FileSystem.from_uri(address)
    if isinstance(files, LocalFileSystem):
        return np.load(path, mmap_mode="r")
    handle, copy = tempfile.mkstemp(suffix=".npy")
    with files.open_input_stream(path) as source, os.fdopen(handle, "wb") as target:
        while block := source.read(1 << 24):
            target.write(block)
    array = np.load(copy, mmap_mode="r")
    os.unlink(copy)  # the mapping keeps the bytes until the worker ends
    return array


def train(docs: DataFrame) -> LanguageModel:
    """Count word pairs of ``docs`` (text) in Spark and store the model as sorted hash arrays."""
    spark = docs.sparkSession
    folder = scratch_folder(spark, "language-model")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 << (size // SHARD_BYTES).bit_length()
    facts = stored(_pair_facts(pair_blocks(docs, shards), folder).groupBy("kind", "key", "address")
                   .agg(*[F.sum(c).alias(c) for c in FACTS]), "pair-facts")

    counted = facts.where("kind = 'words'").agg(
        F.sum(F.col("pairs") + F.col("repeats")).alias("tokens"), F.count("*").alias("distinct"), F.sum("pairs").alias("pairs"),
        *[F.count_if(F.col("pairs") == k).alias(f"n{k}") for k in (1, 2, 3, 4)]).first()
    places = facts.where("kind = 'pairs'").collect()
    seen = [sum(r[name] for r in places) for name in FACTS]
    pair_discounts, word_discounts = _discounts(*seen), _discounts(counted.n1, counted.n2, counted.n3, counted.n4)
    more = counted.distinct - counted.n1 - counted.n2
    unseen = float(word_discounts @ [0, counted.n1, counted.n2, more]) / max(counted.pairs or 0, 1)

    # The share of a context's mass that its pairs keep after discounting.
    total = F.col("pairs") + F.col("repeats")
    taken = (pair_discounts[1] * (F.col("pairs") - F.col("twice") - F.col("often"))
             + pair_discounts[2] * F.col("twice") + pair_discounts[3] * F.col("often"))
    rows = facts.where("kind <> 'pairs'").select(
        "kind", "key", total.cast("double").alias("first"),
        F.when(F.col("kind") == "contexts", (total - taken) / total).otherwise(F.col("pairs")).cast("double").alias("second"))
    files = _write_arrays(rows, folder) | {"pairs": [None] * shards}
    for r in places:
        files["pairs"][r.key] = r.address
    return LanguageModel(counted.tokens or 0, counted.distinct, counted.pairs or 0, pair_discounts, word_discounts, unseen, files)


def _save(address: str, keys: np.ndarray, **facts: np.ndarray) -> None:
    """Write a shard's keys, sorted, and what belongs to them as one array each."""
    files, path = FileSystem.from_uri(address)
    files.create_dir(os.path.dirname(path))
    order = np.argsort(keys)
    for part, values in {"keys": keys, **facts}.items():
        with files.open_output_stream(f"{path}-{part}.npy") as out:
            np.save(out, values[order])


def _pair_facts(blocks: DataFrame, folder: str) -> DataFrame:
    """Write each shard's pairs as sorted arrays; what they say of words, contexts and shards.

    Each word and context has its number of pairs, how often these were seen beyond once each
    (repeats), and how many were seen twice and more often. These add up over shards and are
    mostly 0, which compresses. A row of kind ``pairs`` has the address of a shard's pairs and, in
    the same four columns, how many of them were seen once, twice, three and four times.
    """
    def tallied(kind: str, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(keys)
        starts = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        n = n[order]
        sums = [np.add.reduceat(x, starts) for x in (np.ones_like(n), n - 1, (n == 2).astype(np.int64), (n > 2).astype(np.int64))]
        return pa.record_batch([pa.array([kind] * len(starts)), keys[order[starts]].view(np.int64), *sums,
                                pa.nulls(len(starts), pa.string())], names)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, pairs, shards, counted = [], 0, set(), None
        for batch in batches:
            shards.update(batch.column("shard").to_pylist())
            for block in zip(*(batch.column(name).to_pylist() for name in BLOCK)):
                held.append(_unpacked(*block))
                pairs += len(held[-1][0])
                if pairs >= FLUSH_TOKENS:
                    counted = _summed(*map(np.concatenate, zip(*held, *([counted] if counted else []))))
                    held, pairs = [], 0
        if not held and not counted:
            return
        contexts, words, n = _summed(*map(np.concatenate, zip(*held, *([counted] if counted else []))))
        held, counted = [], None
        address = f"{folder}/pairs-{min(shards)}-{uuid.uuid4().hex}"  # a repeated task writes files of its own
        _save(address, _pair_key(contexts, words), first=np.minimum(n, 0xFFFFFFFF).astype(np.uint32))
        yield tallied("words", words, n)
        yield tallied("contexts", contexts, n)
        first = np.arange(len(shards)) == 0  # shards of one partition share their arrays and are counted once
        yield pa.record_batch([pa.array(["pairs"] * len(shards)), pa.array(sorted(shards), pa.int64()),
                               *(first * np.count_nonzero(n == k) for k in (1, 2, 3, 4)), pa.array([address] * len(shards))], names)

    names = ["kind", "key", *FACTS, "address"]
    return blocks.mapInArrow(write, "kind string, key long, " + ", ".join(f"{name} long" for name in FACTS) + ", address string")


def _write_arrays(rows: DataFrame, folder: str) -> dict[str, list[str | None]]:
    """Write (kind, key, first, second) as sorted arrays; the shards of each kind."""
    sizes = {r.kind: 1 << max(0, (r["count"] - 1) // SHARD_ROWS).bit_length() for r in rows.groupBy("kind").count().collect()}

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind, shards in sizes.items():
                part = batch.filter(pa.compute.equal(batch.column("kind"), kind))
                if part.num_rows:
                    shard = (part.column("key").to_numpy().view(np.uint64) >> np.uint64(32)) // np.uint64((1 << 32) // shards)
                    yield pa.record_batch([part.column("kind"), pa.array(shard.astype(np.int32)), part.column("key"),
                                           part.column("first"), part.column("second")], ["kind", "shard", "key", "first", "second"])

    def write(group: tuple, table: pa.Table) -> pa.Table:
        kind, shard = group[0].as_py(), group[1].as_py()
        address = f"{folder}/{kind}-{shard}-{uuid.uuid4().hex}"  # a repeated task writes files of its own
        _save(address, table["key"].to_numpy().view(np.uint64), first=table["first"].to_numpy(), second=table["second"].to_numpy())
        return pa.table({"kind": [kind], "shard": pa.array([shard], pa.int32()), "address": [address]})

    written = (rows.mapInArrow(placed, "kind string, shard int, key long, first double, second double")
               .groupBy("kind", "shard").applyInArrow(write, "kind string, shard int, address string").collect())
    files = {kind: [None] * sizes.get(kind, 1) for kind in ("words", "contexts")}
    for r in written:
        files[r.kind][r.shard] = r.address
    return files


def with_scores(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score ``docs`` (doc_id, held_out, text): n_tokens, n_known, train_tokens, base_score, score.

    Tokens are words (A-Z as a-z) and one end per text; a null or empty text is its end alone.
    Scores are sums of log10 probabilities over the whole text. ``base_score`` uses word counts
    with half a count added, ``score`` the model. Rows pass one by one, repeated or not.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            for words in _parts(batch.column("text")):
                ends = np.cumsum([len(w) for w in words])
                flat = np.concatenate(words)
                contexts = np.append(BEGIN, flat[:-1])
                contexts[ends[:-1]] = BEGIN
                counts, base, own = model.token_scores(contexts, flat)
                starts = np.append(0, ends[:-1])
                sums.append([np.diff(ends, prepend=0), *(np.add.reduceat(x, starts) for x in ((counts > 0).astype(np.int64), base, own))])
            if sums:
                tokens, known, base, own = map(np.concatenate, zip(*sums))
                yield pa.record_batch([batch.column("doc_id"), batch.column("held_out"), tokens, known,
                                       np.full(len(tokens), model.tokens), base, own], names)

    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "held_out", "text").mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _parts(column: pa.Array) -> Iterator[list[np.ndarray]]:
    """The words of each text, in lists of a bounded number of tokens."""
    held, tokens = [], 0
    for text in texts(column):
        held.append(np.append(word_hashes(text), END))
        tokens += len(held[-1])
        if tokens >= PART_TOKENS:
            yield held
            held, tokens = [], 0
    if held:
        yield held


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's score under a model learned from four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("held_out", held_out(1, 5))
    return with_scores(docs, train(docs.where("NOT held_out")))
