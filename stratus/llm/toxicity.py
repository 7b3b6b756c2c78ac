"""Toxicity by a weighted finite-state grammar over clauses.

A lexicon turns words into symbols: insult, threat, target, negation, reported speech, article.
Small transducers read the symbols of a clause side by side: one passes on the weight of insults, one
that of threats which reach a person, and the others scale it, up when somebody is addressed, down
when the insult is negated, somebody else's words are reported, or a definite article makes it the
name of a thing, as in "take out the trash".  A document's score comes from the clauses that match,
not from words by themselves.

Insults and their weights are learned from labelled documents, as word beginnings, so that other
endings of a known insult are recognised too.  The closed classes are listed here.  Verbs such as
"beat" or "shoot" are harmless more often than not, so what a threat weighs is learned as well, and
it counts once in a text, however long the text is.  How much weight makes a text toxic is learned
from the labels too: enough that a single insult which a clause takes back does not.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.text import fold
from stratus.session import reliable_checkpoint
from stratus.sources.files import read_table

INSULT, THREAT, TARGET, NEGATION, REPORT, ARTICLE = range(6)

#: Closed word classes in English, German, French and Spanish.
WORD_CLASSES = {
    THREAT: "kill hurt destroy beat stab shoot töten umbringen verprügeln tuer frapper matar golpear",
    TARGET: "you your yourself they them du dich dir ihr euch toi vous te tu ustedes usted ti",
    NEGATION: "not never isn't aren't don't nicht kein keine nie jamais pas nunca jamás",
    REPORT: "said says called wrote quoted reported sagte nannte schrieb disait écrivait dijo llamó escribió",
    ARTICLE: "the der die das den dem le la les el los las",
}
_CLASS_OF = {word: symbol for symbol, listed in WORD_CLASSES.items() for word in listed.split()}

#: Transducers as (state, symbol): (next state, factor); a missing arc stays and leaves the weight.
#: A word outside the lexicon is the symbol None.
_ADDRESSED = {(0, TARGET): (1, 1.0), (1, INSULT): (1, 1.25)}
_NEGATED = {(0, NEGATION): (1, 1.0), (1, None): (2, 1.0), (2, None): (0, 1.0),
            (1, INSULT): (0, 0.5), (2, INSULT): (0, 0.5), (1, THREAT): (0, 0.3), (2, THREAT): (0, 0.3)}
_REPORTED = {(0, REPORT): (1, 1.0), (1, INSULT): (1, 0.5), (1, THREAT): (1, 0.6)}
_THING = {(0, ARTICLE): (1, 1.0), (1, None): (0, 1.0), (1, INSULT): (0, 0.5)}
_SCALING = (_ADDRESSED, _NEGATED, _REPORTED, _THING)

_CLAUSE_END = re.compile(r"[.!?;:\n]+")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


@dataclass(frozen=True)
class Grammar:
    """Weights in log odds: of each insult (by its beginning), of a threat, and of a text without either.

    The weight of a threat holds where nothing was learned: with an insult it tells, alone it does not.
    """

    insults: dict
    threat: float = 0.5
    silence: float = -3.0

    def trigger(self) -> re.Pattern:
        """Finds a word that can give a clause weight."""
        stems = sorted(self.insults, key=lambda stem: (-len(stem), stem))
        threats = [rf"{word}\b" for word in WORD_CLASSES[THREAT].split()]
        return re.compile(r"\b(?:" + "|".join([*map(re.escape, stems), *threats]) + ")")


def read_clause(clause: str, grammar: Grammar, longest: int) -> tuple[float, float]:
    """Weight of the insults and strength of the threat in one lower-case clause.

    All transducers read it side by side; a threat that reaches nobody has no strength.
    """
    states = [0] * len(_SCALING)
    weight = 0.0
    threatened, reached = 0.0, False
    for word in _WORD.findall(clause):
        insult = next((grammar.insults[word[:k]] for k in range(min(longest, len(word)), 0, -1)
                       if word[:k] in grammar.insults), None)
        symbol = INSULT if insult is not None else _CLASS_OF.get(word)
        factor = 1.0
        for i, arcs in enumerate(_SCALING):
            states[i], scale = arcs.get((states[i], symbol), (states[i], 1.0))
            factor *= scale
        if symbol == INSULT:
            weight += factor * insult
        elif symbol == THREAT:
            threatened = max(threatened, factor)
        reached = reached or symbol == TARGET
    return weight, threatened if reached else 0.0


def clause_weight(clause: str, grammar: Grammar, longest: int) -> float:
    """Weight of one lower-case clause by itself."""
    insults, threat = read_clause(clause, grammar, longest)
    return insults + threat * grammar.threat


def text_reader(grammar: Grammar) -> Callable[[str], tuple[float, float]]:
    """A function that gives the weight of all insults and the strength of the strongest threat in a text."""
    trigger, longest = grammar.trigger(), max(map(len, grammar.insults), default=0)

    def read(document: str) -> tuple[float, float]:
        total = strongest = 0.0
        lowered = document.lower()
        start = 0
        while (found := trigger.search(lowered, start)) is not None:
            left = max((lowered.rfind(mark, start, found.start()) for mark in ".!?;:\n"), default=-1)
            end = _CLAUSE_END.search(lowered, found.end())
            stop = end.start() if end else len(lowered)
            insults, threat = read_clause(lowered[max(left + 1, start):stop], grammar, longest)
            total += insults
            strongest = max(strongest, threat)
            start = stop
        return total, strongest

    return read


def toxicity(text: Column, grammar: Grammar) -> Column:
    """Score of a text from 0 to 1; null, empty and harmless texts get the same low score."""
    read = text_reader(grammar)

    def score(document: str) -> float:
        insults, threat = read(document)
        total = grammar.silence + insults + threat * grammar.threat
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return texts.map(score).astype("float64")

    return scored(F.coalesce(text, F.lit("")))


def labelled_sample(documents: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """Texts of at most ``per_class`` labelled documents of each class, chosen by a hash of the id.

    The size of the sample is bounded, so its ids can be broadcast and the documents are only read.
    """
    known = labels.select(F.col("doc_id").alias("_id"), "toxic").filter("toxic in (0, 1)").distinct() \
        .filter(fold(F.col("_id")) != 0).withColumn("_order", F.xxhash64("_id"))
    picked = [known.filter(F.col("toxic") == label).orderBy("_order", "_id").limit(per_class) for label in (0, 1)]
    return documents.join(F.broadcast(picked[0].union(picked[1]).drop("_order")), F.col("doc_id") == F.col("_id")) \
        .select("doc_id", "text", "toxic")


def threat_weight(texts: DataFrame, toxic: int, clean: int, doubt: int) -> float | None:
    """Log odds of a threat that reaches a person, from ``toxic``, ``words`` and ``text`` of a labelled sample.

    Copies of a text, which share their three smallest word hashes, count as one.  ``doubt`` imagined texts with a threat are shared out by the size
    of the classes, so a few threats prove little.  None if the sample holds no threat at all.
    """
    read = text_reader(Grammar({}))

    @F.pandas_udf("double")
    def strength(batch: pd.Series) -> pd.Series:
        return batch.map(lambda text: read(text)[1]).astype("float64")

    found = dict(texts.select("toxic", strength(F.coalesce("text", F.lit(""))).alias("strength"),
                              F.expr("slice(array_sort(transform(words, w -> xxhash64(w))), 1, 3)").alias("likeness"))
                 .groupBy("toxic", "likeness").agg(F.max("strength").alias("strength"))
                 .groupBy("toxic").agg(F.sum("strength")).collect())
    if not toxic or not clean or not any(found.values()):
        return None
    share = doubt / (toxic + clean)
    return max(0.0, math.log(found.get(1, 0.0) / toxic + share) - math.log(found.get(0, 0.0) / clean + share))


def silence_weight(texts: DataFrame, insults: dict) -> float | None:
    """Weight of a text without insult: minus the total that best parts the toxic from the clean sample.

    Of equally good totals one a little below the middle is taken: where toxic texts have two
    insults or more, half of one then stays below it and a whole one above.  Toxic texts without any insult tell nothing
    about it.  None if one of the classes is missing.
    """
    read = text_reader(Grammar(insults))

    @F.pandas_udf("double")
    def total(batch: pd.Series) -> pd.Series:
        return batch.map(lambda text: round(2 * read(text)[0]) / 2).astype("float64")

    counts = texts.select("toxic", F.least(total(F.coalesce("text", F.lit(""))), F.lit(50.0)).alias("total")) \
        .groupBy("total").pivot("toxic", [0, 1]).count().fillna(0).orderBy("total").collect()  # a row for each half up to 50
    toxic = [(r.total, r["1"]) for r in counts if r.total > 0 and r["1"]]
    if not toxic or not any(r["0"] for r in counts):
        return None
    errors = {cut / 2: sum(n for t, n in toxic if t < cut / 2) + sum(r["0"] for r in counts if r.total >= cut / 2) for cut in range(1, 101)}
    best = [cut for cut, wrong in errors.items() if wrong == min(errors.values())]
    return -(0.6 * best[0] + 0.4 * best[-1])


def learn_grammar(documents: DataFrame, labels: DataFrame, per_class: int = 6_000, min_texts: int = 4,
                  min_share: float = 0.005, min_log_odds: float = 4.0, longest: int = 12) -> Grammar:
    """Learn which word beginnings mark toxic documents, from at most ``per_class`` texts of each class.

    Only rows outside fold 0 teach.  A beginning of 4 to ``longest`` letters is an insult if its smoothed
    log odds reach ``min_log_odds`` and it occurs in ``min_texts`` different toxic texts and in a share of ``min_share`` of them;
    copies of a text, which share its smallest word hash, count as one, or else every harmless
    word of a much copied toxic text would pass.  Of beginnings that contain one another the one
    that explains most is kept, the longest of equals.  A threat weighs what ``threat_weight`` finds,
    a text without insult what ``silence_weight`` does.  Null texts teach as empty ones.
    """
    texts = labelled_sample(documents, labels, per_class).select("doc_id", "toxic", "text", F.array_distinct(F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(r"[\p{L}]{4,}"), F.lit(0))).alias("words"))
    texts = reliable_checkpoint(texts.withColumn("likeness", F.expr("array_min(transform(words, w -> xxhash64(w)))")))
    sizes = dict(texts.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    heads = F.expr(f"array_distinct(flatten(transform(words, w -> transform(sequence(4, least(length(w), {longest})), k -> left(w, k)))))")
    odds = F.log((F.col("n_toxic") + 0.5) / (toxic + 1.0)) - F.log((F.col("n_clean") + 0.5) / (clean + 1.0))
    # What passes is bounded by the size of the sample, whatever the size of the corpus.
    marks = texts.select("toxic", "likeness", F.explode(heads).alias("head")).groupBy("head").agg(
        F.sum("toxic").alias("n_toxic"), F.sum(1 - F.col("toxic")).alias("n_clean"),
        F.size(F.collect_set(F.when(F.col("toxic") == 1, F.col("likeness")))).alias("n_texts")) \
        .withColumn("odds", odds).filter((F.col("n_texts") >= max(min_texts, min_share * toxic)) & (F.col("odds") >= min_log_odds)).collect()
    insults: dict[str, float] = {}
    for mark in sorted(marks, key=lambda m: (-m.n_toxic * m.odds, -len(m["head"]), m["head"])):
        head = mark["head"]
        if not any(head.startswith(known) or known.startswith(head) for known in insults):
            insults[head] = mark.odds
    threat = threat_weight(texts, toxic, clean, min_texts)
    silence = silence_weight(texts, insults) if insults else None
    if threat is not None and silence is not None:
        threat *= silence / Grammar.silence  # found against the usual silence
    learned = {"threat": threat, "silence": silence}
    return Grammar(insults, **{name: weight for name, weight in learned.items() if weight is not None})


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a grammar learned from the labels outside fold 0."""
    score = toxicity(F.col("text"), learn_grammar(documents, labels))
    return documents.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), score.alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
