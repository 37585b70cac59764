"""Byte-pair encoding against the tokenizer library, and back."""

import os
import random

import pytest
from tokenizers import Tokenizer

from stormlens.llm.bpe import Encoder, decoded, encoded

ODD_TEXTS = [None, "", " ", "The CAT's  cat.\n", "in the theatre" * 300, "a" * 5000, "İstanbul ΣΑΣ ß é é ½ ٣ 你好 \U00010940",
             "x<|endoftext|>y <|startoftext|>", "<|endoftext|", "\x1c.\x1c \x85　b", "don't I'll 'second", "\x00", "</w>w"]


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_made_up_words_encode_as_merged(tokenizer):
    encode, library, draw = Encoder(tokenizer), Tokenizer.from_str(tokenizer), random.Random(3)
    texts = ["".join(draw.choices(letters, k=draw.randrange(1, 60))) for letters in ("aeinrst", "abcdefghijklmnopqrstuvwxyz ", "ab .,'é\n<|>1") for _ in range(2000)]
    assert [encode(text).tolist() for text in texts] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_round_trip_of_odd_texts(spark, tokenizer):
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(ODD_TEXTS)] + [(None, "x", None)] * 2, "doc_id long, text string, tokens string")
    library = Tokenizer.from_str(tokenizer)
    wanted = [library.encode(t or "", add_special_tokens=False).ids for t in ODD_TEXTS]
    rows = decoded(encoded(docs, tokenizer), tokenizer).collect()
    found = {r.doc_id: r for r in rows if r.doc_id is not None}
    assert [list(found[k].tokens) for k in range(len(ODD_TEXTS))] == wanted
    assert [found[k].text for k in range(len(ODD_TEXTS))] == [library.decode(ids, skip_special_tokens=False) for ids in wanted]
    assert sum(r.doc_id is None for r in rows) == 2
    assert encoded(docs.limit(0), tokenizer).count() == 0


def test_unknown_ids_decode_to_nothing(spark, tokenizer):
    rows = spark.createDataFrame([(1, [320, -5, 10**6]), (2, None), (3, [])], "doc_id long, tokens array<int>")
    name = Tokenizer.from_str(tokenizer).id_to_token(320)
    assert {r.doc_id: r.text for r in decoded(rows, tokenizer).collect()} == {1: name, 2: "", 3: ""}
