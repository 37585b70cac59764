"""Toxicity of texts by a weighted finite-state grammar over clauses."""

from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import product
import math

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
import regex

from stormlens.llm.language import held_out
from stormlens.session import stored

# Word classes of the grammar.
INSULTS = """arsehole asshole bastard bitch bitches clown coward cretin crook cunt degenerate dimwit disgrace disgusting
dumb dumbass fool foolish freak garbage halfwit idiot idiotic idiots imbecile loser losers lowlife maggot moron moronic
morons parasite pathetic pig rat retard scum scumbag shithead slut stupid trash ugly vermin whore worthless wretch""".split()
THREATS = "beat burn destroy execute hang hurt kill murder punch rape shoot slap slaughter smash stab strangle".split()
ADDRESSES = "you your yours yourself".split()
TARGETS = "he her him his she their them they".split()
NEGATIONS = "ain't aren't cannot don't isn't never no nobody none nor not wasn't weren't without won't".split()
REPORTS = """alleged alleges called calls claimed claims described describes quote quoted quotes reported reportedly
reports said says term testified word wrote""".split()
CLASSES = {word: name for name, words in (("insult", INSULTS), ("threat", THREATS), ("address", ADDRESSES), ("target", TARGETS),
                                          ("negation", NEGATIONS), ("report", REPORTS)) for word in words}
TRIGGERS = frozenset(INSULTS + THREATS)

# Other languages form insults from a stem and many endings; such stems are learned from labels.
STEM_LENGTHS = (4, 8)
LEAST_FORMS = 8  # words with the stem that stand mostly in toxic texts
FORMS_SHARE = 0.6  # of all words with the stem
LEAST_DEVIATIONS = 6  # by which these words exceed what chance would give, in standard deviations
STEM_LABELS = 200_000  # labelled texts, at the most, from which stems are learned

# One insult by itself may be an everyday word or another language's: more than its weight must
# come together within so many clauses.
ALONE = 1.0
PASSAGE = 12

WORD = regex.compile(r"[\p{L}\p{M}]+(?:['’]\p{L}+)?")
CLAUSE = regex.compile(r"[^.!?;:\n]+")

# A transducer maps (state, word class) to (next state, weight of the match that ends there).
# Pairs that are not listed keep the state with weight 1. All start in state 0.
INSULT = {(0, "insult"): (0, 1.0), (0, "form"): (0, 0.6)}  # learned forms prove less
THREAT = {(0, "threat"): (1, 0.0), (1, "target"): (0, 1.5), (1, "address"): (0, 1.5), (1, "other"): (2, 0.0),
          (2, "target"): (0, 1.5), (2, "address"): (0, 1.5), (2, "other"): (0, 0.0)}  # "kill" alone threatens nobody
TARGET = {(0, "address"): (1, 1.0), (1, "insult"): (1, 1.5)}
NEGATION = {(0, "negation"): (1, 1.0), (1, "insult"): (0, 0.1), (1, "threat"): (0, 0.1), (1, "other"): (2, 1.0),
            (2, "insult"): (0, 0.1), (2, "other"): (3, 1.0), (3, "insult"): (0, 0.1), (3, "other"): (0, 1.0)}
REPORT = {(0, "report"): (1, 1.0), (1, "insult"): (1, 0.3), (1, "threat"): (1, 0.3)}

# These are the toxic shares expected at each level of a text's weight
# before any label is seen, worth PRIOR_ROWS labelled texts.
PRIOR = (0.05, 0.6, 0.8, 0.9, 0.95)
PRIOR_ROWS = 4


@lru_cache(maxsize=1)
def grammar() -> dict[tuple, tuple]:
    """The composition of all transducers.

    Insults and completed threats start a match; target, negation and report scale its weight.
    """
    names = ("insult", "form", "threat", "address", "target", "negation", "report", "other")
    table = {}
    for state in product(range(1), range(3), range(2), range(4), range(2)):
        for name in names:
            steps = [t.get((s, name), (s, 1.0)) for t, s in zip((INSULT, THREAT, TARGET, NEGATION, REPORT), state)]
            insult = steps[0][1] if name in ("insult", "form") else 0.0
            threat = steps[1][1] if state[1] and name in ("address", "target") else 0.0
            table[state, name] = (tuple(s for s, _ in steps), (insult + threat) * math.prod(w for _, w in steps[2:]))
    return table


def clause_weight(words: list[str], forms: frozenset[str] = frozenset()) -> float:
    """The summed weight of all matches in a clause of lower-case words; ``forms`` are insults too."""
    table, state, total = grammar(), (0, 0, 0, 0, 0), 0.0
    for word in words:
        state, weight = table[state, CLASSES.get(word) or ("form" if word in forms else "other")]
        total += weight
    return total


def insulting_forms(words: list[str], stems: tuple[str, ...]) -> frozenset[str]:
    """The ``words`` of a text that continue one of ``stems``."""
    heads = {stem[:STEM_LENGTHS[0]] for stem in stems}
    return frozenset(w for w in set(words) if w[:STEM_LENGTHS[0]] in heads and w.startswith(stems) and w not in stems)


def matched_clauses(text: str, stems: tuple[str, ...] = ()) -> list[tuple[int, str, float]]:
    """The clauses of ``text`` that the grammar matches: number, text and weight of each."""
    words = WORD.findall(text.lower())
    forms = insulting_forms(words, stems)
    if not forms and TRIGGERS.isdisjoint(words):
        return []
    weighed = ((k, c, clause_weight(WORD.findall(c.lower().replace("’", "'")), forms)) for k, c in enumerate(CLAUSE.findall(text)))
    return [(k, clause.strip(), weight) for k, clause, weight in weighed if weight]


def text_weight(text: str, stems: tuple[str, ...] = ()) -> float:
    """The weight of the worst passage of a text; 0 if no passage holds more than one insult alone.

    A passage is PASSAGE clauses long, so neither a long clean text around it nor scattered
    matches in a long text change the result.
    """
    worst, total, recent = 0.0, 0.0, deque()
    for k, _, weight in matched_clauses(text, stems):
        recent.append((k, weight))
        total += weight
        while recent[0][0] <= k - PASSAGE:
            total -= recent.popleft()[1]
        worst = max(worst, total)
    return worst if worst > ALONE + 1e-9 else 0.0


def insult_stems(labelled: DataFrame) -> tuple[str, ...]:
    """Word beginnings that mark toxic texts among ``labelled`` (text, toxic).

    Most words with such a stem, and no fewer than LEAST_FORMS, stand mostly in toxic texts, far
    more than among all words.
    Copies of a text add no new words, so they make no stem. Of stems that continue each other
    the shortest is returned.
    """
    found = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}]+"), F.lit(0)))
    words = stored(labelled.select("toxic", F.explode(found).alias("word")).where(F.length("word") > STEM_LENGTHS[0])
                   .groupBy("word").agg((F.avg("toxic") > 0.5).cast("int").alias("toxic")), "labelled-words")
    share = words.agg(F.avg("toxic")).first()[0] or 0.0
    chance = F.col("words") * share + LEAST_DEVIATIONS * F.sqrt(F.col("words") * share * (1 - share))
    lengths = F.sequence(F.lit(STEM_LENGTHS[0]), F.least(F.lit(STEM_LENGTHS[1]), F.length("word") - 1))
    stems = (words.select("toxic", F.explode(F.transform(lengths, lambda k: F.left("word", k))).alias("stem"))
             .groupBy("stem").agg(F.sum("toxic").alias("forms"), F.count("*").alias("words"))
             .where((F.col("forms") >= LEAST_FORMS) & (F.col("forms") >= FORMS_SHARE * F.col("words"))
                    & (F.col("forms") > chance)))
    shortest = []
    for r in sorted(stems.collect(), key=lambda r: (len(r.stem), r.stem)):
        if not r.stem.startswith(tuple(shortest)):
            shortest.append(r.stem)
    return tuple(shortest)


def with_weight(docs: DataFrame, stems: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with the columns weight (of the worst passage) and level (0 to 4)."""
    def weigh(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([text_weight(text.as_py() or "", stems) for text in column], pa.float64())

    rows = docs.select(F.struct("*").alias("row"), F.arrow_udf(weigh, "double")("text").alias("weight"))
    level = (F.when(F.col("weight") == 0, 0).when(F.col("weight") < 1.5, 1).when(F.col("weight") < 2.5, 2)
             .when(F.col("weight") < 4, 3).otherwise(4))
    return rows.select("row.*", "weight", level.alias("level"))


def level_scores(labelled: DataFrame) -> list[float]:
    """The toxic share at each level among ``labelled`` (level, toxic), smoothed, never falling."""
    seen = {r.level: (r.toxic, r.n) for r in labelled.where("toxic IS NOT NULL").groupBy("level").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("n")).collect()}
    scores, most = [], 0.0
    for level, prior in enumerate(PRIOR):
        toxic, n = seen.get(level, (0, 0))
        most = max(most, (toxic + PRIOR_ROWS * prior) / (n + PRIOR_ROWS))
        scores.append(most)
    return scores


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score ``docs`` (doc_id, held_out, text) after learning from ``labels`` (doc_id, toxic).

    Returns doc_id, held_out, score, predicted, weight. Labels of held-out documents are not
    used. Two things are learned: stems of insults that the word lists lack, from STEM_LABELS
    labelled texts at the most, and the toxic share at each level of matched weight, from all
    labels. A null or empty text matches nothing. Rows pass one by one, repeated or not. Without
    labels the word lists and prior shares hold.
    """
    learned = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = learned.orderBy(F.xxhash64("doc_id"), "doc_id").limit(STEM_LABELS)
    stems = insult_stems(docs.where("NOT held_out").join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    weighed = stored(with_weight(docs.select("doc_id", "held_out", "text"), stems).drop("text"), "clause-weights")
    scores = level_scores(weighed.where("NOT held_out").select("doc_id", "level").join(learned, "doc_id"))
    score = F.element_at(F.array(*map(F.lit, scores)), F.col("level") + 1)
    return (weighed.withColumn("score", score)
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "weight"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("held_out", held_out(0, 5))
    return toxicity_scores(docs, spark.read.parquet(f"{folder}/labels.parquet"))
