"""Encode texts with a byte-pair tokenizer and decode them again, exactly as its merges would."""

from collections.abc import Callable, Iterator
from functools import lru_cache
import json
import os
import re

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
import regex
from tokenizers import Tokenizer

KEPT_LENGTH = 64  # characters; longer stretches of text are encoded anew each time
KEPT_TEXTS = 1 << 18
KEPT_PAIRS = 1 << 18
# Latin text that every version of Unicode treats alike and that normalisation leaves as it is.
PLAIN = re.compile("[ -~\xa1-\u012f\u0131-\u017f]*")
ROWS = 256  # texts handled at once; some are very long
LATEST = 1 << 31
WORD_END = "</w>"
LAST = 0x10000  # added to the code of a word's last symbol, as tokens that end a word differ from others


class Encoder:
    """Splits texts into token ids.

    Merging pairs in rank order has one result per word, and a row of tokens is that result
    exactly if each two neighbours alone would merge into themselves. So no merging is needed:
    the longest token at each place is tried first, its fit with the token before is looked up,
    and a place from which no token leads on is never tried again.
    """

    def __init__(self, tokenizer: str):
        settings, library = json.loads(tokenizer), Tokenizer.from_str(tokenizer)
        model, cutting = settings["model"], settings["pre_tokenizer"].get("pretokenizers", [{}])
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END or cutting[0].get("behavior") != "Removed":
            raise ValueError("only byte-pair tokenizers with word ends that drop white space are supported")
        self.normalize, self.cut = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.words = regex.compile(cutting[0]["pattern"]["Regex"])
        self.symbols = {k: "".join(word for word, _ in self.cut(chr(k))) for k in range(0x180)}
        self.special_ids = {t["content"]: t["id"] for t in settings["added_tokens"]}
        special = map(regex.escape, sorted(self.special_ids, key=len, reverse=True))
        self.special = regex.compile(f"({'|'.join(special)})" if self.special_ids else "(?!)")

        ids = {_with_last(t): k for t, k in model["vocab"].items() if t not in self.special_ids}
        pairs = [tuple(map(_with_last, pair if isinstance(pair, list) else pair.split(" "))) for pair in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self.made = {a + b: (rank, a, b) for rank, (a, b) in enumerate(pairs)}
        if len(self.made) < len(pairs):
            raise ValueError("only vocabularies with one merge per token are supported")
        parts = {text: self.made.get(text) for text in ids}
        # No merging ends in a token whose parts would be merged otherwise.
        self.ids = {text: np.int32(ids[text]).tobytes() for text, made in parts.items() if not made or self._stay_apart(made[1], made[2], made[0])}
        self.automaton = ahocorasick.Automaton()
        for text in self.ids:
            self.automaton.add_word(text, text)
        self.automaton.make_automaton()
        self.shorter = {text: next((text[:n] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ids), None) for text in self.ids}
        self.fits = lru_cache(KEPT_PAIRS)(self._stay_apart)
        self.known, self.known_words = _Known(self._stretch), _Known(self.encode_word)

    def __call__(self, text: str) -> np.ndarray:
        parts = self.special.split(text)
        found = [self._ids(parts[0])]
        for mark, part in zip(parts[1::2], parts[2::2]):
            found += [np.int32(self.special_ids[mark]).tobytes(), self._ids(part)]
        return np.frombuffer(b"".join(found), np.int32)

    def forget(self) -> None:
        """Free what was kept of earlier texts; a worker may do other work next."""
        self.fits.cache_clear()
        for known in (self.known, self.known_words):
            known.clear()
            known.older = {}

    def _ids(self, text: str) -> bytes:
        # No token spans a space, so each stretch between spaces is encoded once.
        return b"".join(map(self.known.__getitem__, text.split(" ")))

    def _stretch(self, text: str) -> bytes:
        if PLAIN.fullmatch(text):  # as the library does, whose calls are slow
            words = (word.translate(self.symbols) for word in self.words.findall(text.lower()))
        else:
            words = (word for word, _ in self.cut(self.normalize(text)))
        return b"".join(map(self.known_words.__getitem__, words))

    def encode_word(self, word: str) -> bytes:
        """The token ids of one word, given as one character per byte."""
        word = word[:-1] + chr(ord(word[-1]) + LAST)
        longest, shorter, fits = self.automaton.iter_long, self.shorter, self.fits
        path, at, last, dead = [], 0, len(word), set()
        token = next(longest(word))[1]
        while True:
            while token and (path and not fits(path[-1], token) or dead and at + len(token) in dead):
                token = shorter[token]
            if token:
                path.append(token)
                at += len(token)
                if at == last:
                    return b"".join([self.ids[token] for token in path])
                token = next(longest(word, at))[1]
            else:
                dead.add(at)
                token = path.pop()
                at -= len(token)
                token = shorter[token]

    def _stay_apart(self, a: str, b: str, until: int = LATEST) -> bool:
        """Whether no merge before rank ``until`` joins neighbours ``a`` and ``b`` or their parts.

        Goes back in time: the token made last is replaced by its part at the border. Equal
        merges happen from left to right.
        """
        until_a = until_b = until
        while True:
            rank = self.ranks.get((a, b), LATEST)
            if rank < until_a and (rank < until_b or rank == until_b < until):
                return False
            made_a, made_b = self.made.get(a), self.made.get(b)
            if not made_a and not made_b:
                return True
            if made_a and (not made_b or made_a[0] >= made_b[0]):
                until_a, _, a = made_a
            else:
                until_b, b, _ = made_b


class _Known(dict):
    """Ids of short texts, computed when first asked for. When full, only texts still in use stay."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode, self.older = encode, {}

    def __missing__(self, text: str) -> bytes:
        found = self.older.get(text)
        if found is None:
            found = self.encode(text)
        if len(text) <= KEPT_LENGTH:
            if len(self) >= KEPT_TEXTS:
                self.older = dict(self)
                self.clear()
            self[text] = found
        return found


def _with_last(token: str) -> str:
    """A token as symbols, the last one marked if it ends a word."""
    if not token.endswith(WORD_END) or token == WORD_END:
        return token
    token = token[:-len(WORD_END)]
    return token[:-1] + chr(ord(token[-1]) + LAST)


@lru_cache(1)
def _encoder(tokenizer: str) -> Encoder:
    """One encoder serves all tasks of a worker."""
    return Encoder(tokenizer)


def encoded(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The token ids of every row of ``docs`` (doc_id, text): doc_id, tokens.

    ``tokenizer`` is the content of a tokenizer file in JSON. Begin and end marks are not added;
    special strings inside a text become their one token. A null or empty text has no tokens.
    Repeated rows each give a row, other columns are left out, an empty table gives an empty one.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = _encoder(tokenizer)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                tokens = [encode_text(text.as_py() or "") for text in part.column("text")]
                offsets = np.cumsum([0, *map(len, tokens)], dtype=np.int32)
                yield pa.record_batch([part.column("doc_id"), pa.ListArray.from_arrays(offsets, np.concatenate(tokens))], ["doc_id", "tokens"])
        encode_text.forget()

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, tokens array<int>")


def decoded(rows: DataFrame, tokenizer: str) -> DataFrame:
    """``rows`` with the text of their ``tokens`` as column ``text``, tokens separated by spaces.

    The vocabulary is one string of all tokens with an offset for each id, so a token is found
    in constant time. Null tokens give an empty text; an id outside the vocabulary gives nothing.
    A column ``text`` that is already there is replaced.
    """
    settings = json.loads(tokenizer)
    if settings["decoder"]:
        raise ValueError("only tokenizers without a decoder are supported")
    names = settings["model"]["vocab"] | {t["content"]: t["id"] for t in settings["added_tokens"]}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_id = {k: name for name, k in names.items()}
        table = pa.array([by_id.get(k) for k in range(max(by_id) + 1)], pa.string())
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                tokens = part.column("tokens")
                ids = tokens.flatten().to_numpy(zero_copy_only=False)
                known = (ids >= 0) & (ids < len(table))
                ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(tokens), 0).to_pylist()])
                offsets = np.append(0, np.cumsum(known, dtype=np.int32))[ends]
                texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), table.take(pa.array(ids[known]))), " ")
                yield pa.record_batch([*part.columns, texts], [*part.schema.names, "text"])

    rows = rows.drop("text")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(decode, f"{fields}, text string")


def document_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of all documents under the word-level BPE in the folder TOKENIZER_DIR, as their
    number and digests of the ids and of the decoded text."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    tokens = encoded(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
    return decoded(tokens, tokenizer).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
