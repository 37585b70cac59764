"""Language, toxicity, benchmark matches, token counts and the language model."""

from collections import Counter, defaultdict
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stormlens.llm import language_model, word_hashes
from stormlens.llm.decontamination import benchmark_matches, without_benchmark
from stormlens.llm.language import held_out, in_a_language, language_prototypes, with_language
from stormlens.llm.token_counts import token_counts
from stormlens.llm.toxicity import insult_stems, matched_clauses, text_weight, toxicity_scores

DOCS = "doc_id long, text string"


def test_word_hashes_follow_words():
    text = "The cat\x0bthe x  CAT É é\n" * 3
    words = text.encode().lower().split()
    hashes = word_hashes.word_hashes(text.encode()).tolist()
    assert len(hashes) == len(words)
    assert len(set(zip(hashes, words))) == len(set(hashes)) == len(set(words))
    assert len(word_hashes.word_hashes(b"")) == len(word_hashes.word_hashes(b" \n")) == 0


def test_long_texts_hash_in_parts(monkeypatch):
    text = b"alpha beta  gamma\n" * 500 + b"x" * 3000 + b" end"
    whole = word_hashes.word_hashes(text)
    monkeypatch.setattr(word_hashes, "CHUNK", 1000)
    assert np.array_equal(whole, word_hashes.word_hashes(text))


def sentences(draw, syllables, count):
    """Made-up prose from a language's syllables."""
    return [" ".join("".join(draw.choices(syllables, k=draw.randrange(1, 4))) for _ in range(draw.randrange(8, 40))) for _ in range(count)]


def test_languages_are_told_apart(spark):
    draw = random.Random(1)
    made = {"xa": ["ka", "to", "mi", "ru"], "xb": ["sch", "ein", "ung", "er"], "xc": ["ção", "lh", "os", "é"]}
    rows = [(k, t, lang) for k, (t, lang) in enumerate((t, lang) for lang, s in made.items() for t in sentences(draw, s, 60))]
    docs = spark.createDataFrame(rows, DOCS + ", lang string").withColumn("held_out", held_out(2, 4))
    prototypes = language_prototypes(docs.where("NOT held_out"))
    odd = spark.createDataFrame([(1000, None, None), (1001, "12 !?", None), (1002, "", "xa"), (None, rows[0][1] * 3000, None)], DOCS + ", lang string")
    found = with_language(docs.drop("held_out").union(odd).withColumn("score", F.lit("clash")), prototypes).collect()
    learned = [r for r in found if r.doc_id is not None and r.doc_id < 1000]
    assert len(learned) == 180 and sum(r.lang_pred == r.lang for r in learned) >= 175
    rest = {r.doc_id: (r.lang_pred, r.score) for r in found if r not in learned}
    assert rest[1000] == rest[1001] == rest[1002] == ("und", 0.0)
    assert rest[None][0] == "xa" and 0.5 < rest[None][1] <= 1


def test_documents_without_letters_go_even_if_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "abc", None), (2, "...", None), (3, None, "en"), (None, "d", None)], DOCS + ", lang string")
    assert sorted((r.doc_id or 0) for r in in_a_language(docs).collect()) == [0, 1]
    assert in_a_language(docs).columns == docs.columns
    assert in_a_language(docs.limit(0)).count() == 0


# The insults below are made up for the test.
def weight(text):
    return sum(w for *_, w in matched_clauses(text))


def test_clauses_weigh_by_their_grammar():
    assert weight("The weather is fine.") == weight("") == weight("kill the process") == 0
    assert weight("you idiot") > weight("what an idiot") > weight("he said: an idiot") * 0 + weight("not an idiot")
    assert weight("she said what an idiot") < weight("what an idiot")
    assert weight("I will kill you") >= 1
    assert matched_clauses("Fine. You moron! Bye.")[0][:2] == (1, "You moron")


def test_everyday_words_do_not_decide():
    calm = "The council met and talked about the weather. " * 3000
    everyday = ["Beat the eggs and add them to the flour.", "Der Rat der Stadt tagt heute.", "The farmer fed the pig.",
                "Garbage collection in Java is automatic.", calm, f"The pig slept. {calm} Take out the trash."]
    assert [text_weight(text) for text in everyday] == [0] * len(everyday)
    passage = "You stupid moron, I will kill you."
    assert text_weight(f"{calm}{passage} {calm}") == text_weight(passage) > 2


def test_toxicity_is_learned_from_labels(spark):
    docs = [(k, "you are an idiot and a moron" if k % 4 == 0 else "a calm text about rain") for k in range(200)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(200)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    rows = spark.createDataFrame(docs + [(900, None), (None, ""), (900, "you scum")], DOCS).withColumn("held_out", held_out(0, 5))
    found = toxicity_scores(rows, labels).collect()
    assert len(found) == 203 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    assert all(r.predicted == (r.doc_id % 4 == 0) for r in found if r.doc_id is not None and r.doc_id < 900)
    assert toxicity_scores(rows.limit(0), labels.limit(0)).count() == 0


def test_insults_of_other_languages_are_learned_as_stems(spark):
    # Made-up words: toxic texts hold forms of one stem, each text its own.
    draw = random.Random(4)
    endings = [a + b for a in "bdfglmnr" for b in "aeiou"]

    def text(toxic):
        words = ["".join(draw.choices(endings, k=3)) for _ in range(40)]
        return " ".join(words + ["zwork" + draw.choice(endings) for _ in range(3 * toxic)])

    docs = [(k, text(k % 4 == 0)) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)], "doc_id long, toxic int")
    rows = spark.createDataFrame(docs, DOCS).withColumn("held_out", held_out(0, 5))
    assert insult_stems(rows.join(labels, "doc_id")) == ("zwor",)
    assert all(r.predicted == (r.doc_id % 4 == 0) for r in toxicity_scores(rows, labels).collect())
    copies = spark.createDataFrame([("once upon a time there was a zworka", 1)] * 50, "text string, toxic int")
    assert insult_stems(copies) == insult_stems(copies.limit(0)) == ()
    assert text_weight("calm words " * 200 + "zworka", ("zwor",)) == 0  # a single one is chance


ITEM = "A farmer sells 12 apples to Maria for 3 dollars each and keeps 5 apples for himself. How much money does Maria pay?"


def test_benchmark_items_are_found_with_other_values(spark):
    filler = " ".join(f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(300))
    docs = {
        1: f"{filler} {ITEM} {filler}", 2: ITEM.upper().replace(",", ""), 3: ITEM.replace("12", "40").replace("Maria", "John Smith").replace("dollars", "euros"),
        4: filler, 5: "A farmer sells 12 apples to someone.", 6: None, 7: "", 8: "1 2 3 4 5 6 7 8 9",
    }
    benchmark = spark.createDataFrame([(70, ITEM), (71, None), (72, ""), (73, "9 8 7 6 5 4 3 2 1"), (None, filler), (70, ITEM)], "item_id long, text string")
    table = spark.createDataFrame(list(docs.items()) + [(None, ITEM), (1, docs[1])], DOCS).withColumn("digest", F.lit("clash"))
    found = {(r.doc_id, r.item_id): r.verbatim for r in benchmark_matches(table, benchmark).collect()}
    assert {k for k in found} >= {(1, 70), (3, 70), (None, 70)} and {d for d, _ in found} <= {1, 2, 3, None}
    assert found[1, 70] and not found[3, 70]
    left = without_benchmark(table, benchmark)
    assert left.columns == table.columns and {4, 5, 6, 7, 8} <= {r.doc_id for r in left.collect()} <= {2, 4, 5, 6, 7, 8}
    assert benchmark_matches(table.limit(0), benchmark).count() == benchmark_matches(table, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("common", [0, 3, 1000])
def test_token_counts_equal_the_tokenizer(spark, common):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["", None, " ", "a  b\n\n c\t", "It's 3,000 km<|endoftext|>", "x  <|endoftext|> <|endoftext|>y", "naïve 你好 🙂🙂   ء٣", "<|endof text|>",
             "we'll WE'LL ''s", "\x00\x01 7", "same", "same", "ab" * 30000, "word " * 9000, "\r\n\r\n  end  "]
    rows = [(k, t) for k, t in enumerate(texts)] + [(4, texts[4]), (4, "other"), (None, "same")]
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        n = len(tokenizer.encode(text or "", add_special_tokens=False))
        expected[doc_id, len((text or "").encode()), n, n > 1024] += 1
    docs = spark.createDataFrame(rows, DOCS).withColumn("piece", F.lit("clash"))
    with open(path, encoding="utf-8") as file:
        content = file.read()
    assert Counter(map(tuple, token_counts(docs, content, common=common).collect())) == expected
    assert token_counts(docs.limit(0), content).count() == 0


def kneser_ney(texts):
    """log10 probability of a text under pair counts, word by word."""
    pairs = Counter()
    for text in texts:
        words = ["<s>", *text.lower().split(), "</s>"]
        pairs.update(zip(words, words[1:]))
    follow, before, total = defaultdict(dict), Counter(), Counter()
    for (h, w), n in pairs.items():
        follow[h][w] = n
        before[w] += 1
        total[w] += n

    def discounts(counts):
        n = Counter(counts)
        if not (n[1] and n[2] and n[3]):
            return [0, 0.5, 0.75, 1.0]
        y = n[1] / (n[1] + 2 * n[2])
        return [0, *(min(max(k - (k + 1) * y * n[k + 1] / n[k], 0), k - 0.01) for k in (1, 2, 3))]

    high, low = discounts(pairs.values()), discounts(before.values())
    unseen = sum(low[min(n, 3)] for n in before.values()) / len(pairs)

    def probability(h, w):
        lower = (before[w] - low[min(before[w], 3)]) / len(pairs) + unseen / (len(total) + 1)
        kept = {x: n - high[min(n, 3)] for x, n in follow[h].items()}
        mass = sum(follow[h].values()) or 1
        return kept.get(w, 0) / mass + (1 - sum(kept.values()) / mass) * lower

    return probability, total


def test_language_model_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_ROWS", 20)
    monkeypatch.setattr(language_model, "SHARD_BYTES", 500)
    monkeypatch.setattr(language_model, "BLOCK_PAIRS", 7)
    draw = random.Random(2)
    texts = [" ".join(draw.choices("the a cat dog sat ran on mat Mat far b c d e f g h i j k l m n".split(), weights=[9, 7, 5, 5, 4, 4, 3, 3] + [1] * 15, k=12)) for _ in range(60)]
    probability, total = kneser_ney(texts)
    assert sum(probability("the", w) for w in total) + probability("the", "?") == pytest.approx(1)
    model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    asked = texts[:5] + ["the cat flew", "", None, "THE  cat\n" * 2000]
    rows = spark.createDataFrame(list(enumerate(asked)), DOCS).withColumn("held_out", F.lit(True)).withColumn("score", F.lit("clash"))
    tokens = sum(total.values())
    for r in language_model.with_scores(rows, model).collect():
        words = ["<s>", *(asked[r.doc_id] or "").lower().split(), "</s>"]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words) - 1, sum(w in total for w in words[1:]), tokens)
        assert r.score == pytest.approx(sum(math.log10(probability(h, w)) for h, w in zip(words, words[1:])))
        assert r.base_score == pytest.approx(sum(math.log10((total[w] + 0.5) / (tokens + 0.5 * (len(total) + 1))) for w in words[1:]))


def test_pairs_seen_once_count(spark):
    docs = spark.createDataFrame([("red fox",), ("red hen",), ("old fox",), ("old hen",), ("old cow",)], "text string")
    asked = spark.createDataFrame([(1, "red hen"), (2, "red cow")], DOCS).withColumn("held_out", F.lit(True))
    score = {r.doc_id: r.score for r in language_model.with_scores(asked, language_model.train(docs)).collect()}
    assert score[1] > score[2] + 0.3  # "red hen" was read once, "red cow" never


def test_tasks_add_up_their_pairs(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FLUSH_TOKENS", 5)
    docs = spark.createDataFrame([("a b a b",), ("b a",), (None,), ("a b",)] * 9, "text string").coalesce(1)
    for held in (1, 4, 1000):
        monkeypatch.setattr(language_model, "HELD_PAIRS", held)
        sums = Counter()
        for r in language_model.pair_blocks(docs, 4).collect():
            for context, word, n in zip(*language_model._unpacked(*r[1:])):
                sums[context, word] += n
        assert sorted(sums.values()) == sorted(9 * n for n in (3, 2, 2, 2, 1, 1, 1))


def test_language_model_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], DOCS).withColumn("held_out", F.lit(False))
    row = language_model.with_scores(docs, language_model.train(docs.limit(0))).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and row.score <= 0
    assert language_model.with_scores(docs.limit(0), language_model.train(docs)).count() == 0
