"""Scoring texts for toxicity with a weighted finite-state grammar.

Words become symbols (insult, threat, target, negation, report, other). Small
transducers rewrite a clause's symbols one after another: negations and
reported speech take the edge off an insult, a target sharpens it. They are
composed into one transducer, which reads every clause that holds an insult or
a threat. What counts is the kind of each clause, not the isolated word.

The vocabulary of insults is learned from labelled texts, as weighted word
beginnings, so it follows languages and inflections that no fixed list covers.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from breachboard.sources.workspace import shared_root

TRAINING_ROWS = 20_000
LONGEST_STEM = 12
SHORTEST_STEM = 3
LEAST_CONTEXTS = 8
#: Log of how much more frequent a learned word is in toxic texts, at least.
LEAST_WEIGHT = 2.0
KNOWN_WEIGHT = 7.0

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = "ITYNRo"
#: An insult or threat after a negation, in reported speech, or at a target.
NEGATED, REPORTED, DIRECTED = "nrd"

#: Words known beforehand, in the languages that the vocabulary has to cover.
KNOWN_WORDS = {
    INSULT: "idiot idiots moron morons loser losers scum stupid worthless pathetic",
    THREAT: "kill hurt beat burn destroy töten umbringen tuer frapper matar golpear",
    TARGET: "you your yourself he she they him her them du dich ihr tu toi vous usted ustedes",
    NEGATION: "not never no isn't aren't nicht kein keine pas jamais nunca",
    REPORT: "said says wrote writes called quoted sagte schrieb dit écrit dijo escribió",
}
#: The kinds of clauses that are evidence, in the order of a model's worths.
KINDS = (INSULT, DIRECTED, NEGATED, REPORTED)

_CLASSES = {w: s for s in (TARGET, NEGATION, REPORT) for w in KNOWN_WORDS[s].split()}
_SPACES = {c: " " for c in range(128) if not (chr(c).isalpha() or chr(c) == "'")}
_SPACES |= dict.fromkeys(map(ord, "\u00a0\u202f«»“”„‘–—¿¡"), " ") | {ord("’"): "'"}
_SPACES |= dict.fromkeys(map(ord, ".!?;:,\n…"), " \n ")


class Transducer(NamedTuple):
    """Arcs from (state, symbol read) to (next state, symbols written).

    Symbols without an arc are copied and lead back to ``start``, or keep the
    state if ``stays``.
    """

    start: int
    arcs: dict[tuple[int, str], tuple[int, str]]
    stays: bool = False

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        return self.arcs.get((state, symbol), (state if self.stays else self.start, symbol))


#: "Not an idiot": an insult or threat up to two words after a negation.
NEGATIONS = Transducer(
    0,
    {(0, NEGATION): (1, OTHER), (1, NEGATION): (1, OTHER), (2, NEGATION): (1, OTHER)}
    | {(3, NEGATION): (1, OTHER)}
    | {(k, s): (k + 1, s) for k in (1, 2) for s in (OTHER, TARGET, REPORT)}
    | {(k, INSULT): (0, NEGATED) for k in (1, 2, 3)}
    | {(k, THREAT): (0, OTHER) for k in (1, 2, 3)},
)
#: "They said idiot": everything after a word of saying, to the clause's end.
REPORTS = Transducer(
    0, {(0, REPORT): (1, OTHER), (1, INSULT): (1, REPORTED), (1, THREAT): (1, OTHER)}, stays=True
)
#: "You idiot": insults after a target are directed. Threats need a target.
TARGETS = Transducer(
    0,
    {
        (0, TARGET): (1, OTHER),
        (1, INSULT): (1, DIRECTED),
        (1, THREAT): (1, DIRECTED),
        (0, THREAT): (2, OTHER),
        (2, TARGET): (1, DIRECTED),
    },
    stays=True,
)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that writes what ``second`` makes of ``first``'s output."""
    numbers = {(first.start, second.start): 0}
    waiting = [(first.start, second.start)]
    arcs = {}
    while waiting:
        pair = waiting.pop()
        for symbol in (INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER, NEGATED, REPORTED, DIRECTED):
            one, written = first.step(pair[0], symbol)
            two, out = second.step(pair[1], written)
            if (one, two) not in numbers:
                numbers[one, two] = len(numbers)
                waiting.append((one, two))
            arcs[numbers[pair], symbol] = (numbers[one, two], out)
    return Transducer(0, arcs)


GRAMMAR = compose(compose(NEGATIONS, REPORTS), TARGETS)


class ToxicityModel(NamedTuple):
    """Learned word beginnings and what each kind of clause is worth.

    ``stems`` maps beginnings of insulting words, or whole words where they end
    in a space, to weights. ``worths`` has a factor for the summed weights in
    clauses of each kind and, last, one for insults per hundred words.
    """

    stems: Mapping[str, float]
    worths: tuple[float, ...]
    base: float


#: Without labels, one plain insult makes a text toxic.
UNTRAINED = ToxicityModel({}, (0.6, 0.8, 0.0, 0.0, 0.0), -3.0)


def word_finder(stems: Mapping[str, float]) -> ahocorasick.Automaton:
    """An automaton finding insults and threats in a text with spaced words."""
    found = ahocorasick.Automaton()
    for symbol in (THREAT, INSULT):
        for word in KNOWN_WORDS[symbol].split():
            found.add_word(f" {word} ", (symbol, KNOWN_WEIGHT))
    for stem, weight in stems.items():
        found.add_word(f" {stem}", (INSULT, weight))
    found.make_automaton()
    return found


def clause_evidence(text: str | None, finder: ahocorasick.Automaton) -> list[float]:
    """Summed weights by kind of clause, and those of insults per hundred words.

    The whole text is searched for listed words. Only clauses that hold one are
    read by the grammar; others can't yield anything.
    """
    spaced = f" {(text or '').lower().translate(_SPACES)} "
    clauses: dict[int, dict[int, tuple[str, float]]] = {}
    for end, found in finder.iter(spaced):
        at = spaced.rfind(" ", 0, end) + 1
        clauses.setdefault(spaced.rfind("\n", 0, at) + 1, {})[at] = found
    evidence = dict.fromkeys(KINDS, 0.0)
    for start, listed in clauses.items():
        stop = spaced.find("\n", start)
        state = GRAMMAR.start
        for word in re.finditer(r"\S+", spaced[start : stop if stop >= 0 else None]):
            symbol, weight = listed.get(start + word.start(), ("", KNOWN_WEIGHT))
            state, out = GRAMMAR.step(state, symbol or _CLASSES.get(word[0], OTHER))
            if out in evidence:
                evidence[out] += weight
    total = evidence[INSULT] + evidence[DIRECTED]
    density = 100 * total / (50 + len(spaced.split())) if total else 0.0
    return [*evidence.values(), density]


def toxicity_score(evidence: list[float], model: ToxicityModel) -> float:
    """The probability that a text with this evidence is toxic."""
    sum_ = model.base + sum(w * e for w, e in zip(model.worths, evidence))
    return 1 / (1 + math.exp(-max(-50.0, min(50.0, sum_))))


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    training_rows: int = TRAINING_ROWS,
) -> ToxicityModel:
    """Learn the vocabulary and the worths of clauses from labelled texts.

    ``labels`` has the id column and ``toxic``, 1 or 0; rows with another or no
    label are left out. At most ``training_rows`` labelled rows are used, those
    with the smallest hashes of their ids. Unless they hold both toxic and
    clean texts, the result is ``UNTRAINED``, which has the known words only.

    A word counts once for each word that stands before it, so a text with
    many copies does not make its own words suspicious.
    """
    shared_root(docs.sparkSession)
    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & F.col(id_column).isNotNull())
        .groupBy(F.col(id_column).alias("labelled_id"))
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(training_rows)
    )
    texts = docs.select(F.col(id_column).alias("labelled_id"), F.col(text_column).alias("text"))
    known = texts.join(F.broadcast(chosen), "labelled_id").select("text", "toxic").checkpoint()
    if known.select("toxic").distinct().count() < 2:
        return UNTRAINED
    stems = _choose_stems(_count_stems(known).collect())
    evidence = known.select(
        array_to_vector(_evidence_of(stems)("text")).alias("features"),
        F.col("toxic").cast("double").alias("label"),
    )
    fitted = LogisticRegression(regParam=1e-4, maxIter=50).fit(evidence)
    return ToxicityModel(stems, tuple(fitted.coefficients.tolist()), fitted.intercept)


def _count_stems(known: DataFrame) -> DataFrame:
    """Word beginnings that are frequent in toxic texts, with their contexts."""
    words = known.select(F.split(F.lower("text"), r"[^\p{L}]+").alias("word"), "toxic")
    before = F.concat(F.array(F.lit("")), "word").alias("before")
    seen = (
        words.select(F.explode(F.arrays_zip("word", before)).alias("pair"), "toxic")
        .groupBy("pair")
        .agg(F.max("toxic").alias("toxic"), F.max(1 - F.col("toxic")).alias("clean"))
        .groupBy("pair.word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .checkpoint()
    )
    usual = seen.agg(F.sum("toxic") / F.sum("clean")).first()[0]
    beginnings = F.transform(
        F.sequence(F.lit(SHORTEST_STEM), F.least(F.length("word"), F.lit(LONGEST_STEM))),
        lambda k: F.col("word").substr(F.lit(1), k),
    )
    return (
        seen.where(F.length("word") >= SHORTEST_STEM)
        .select(
            F.explode(F.array_append(beginnings, F.concat("word", F.lit(" ")))).alias("stem"),
            "toxic",
            "clean",
        )
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") >= LEAST_CONTEXTS)
        .withColumn("weight", F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5) / usual))
        .where(F.col("weight") >= LEAST_WEIGHT)
    )


def _choose_stems(counted: list[Row]) -> dict[str, float]:
    """Of beginnings that cover almost the same, the longest one."""
    toxic = {row["stem"]: row["toxic"] for row in counted}
    weight = {row["stem"]: row["weight"] for row in counted}
    chosen: dict[str, float] = {}
    for stem in sorted(toxic):
        if not any(stem.startswith(c) for c in chosen):
            same = (s for s in toxic if s.startswith(stem) and toxic[s] >= 0.9 * toxic[stem])
            longest = max(same, key=len)
            chosen[longest] = weight[longest]
    return chosen


def _evidence_of(stems: Mapping[str, float]):
    finder: list[ahocorasick.Automaton] = []

    @F.arrow_udf("array<double>")
    def evidence(texts: pa.Array) -> pa.Array:
        if not finder:
            finder.append(word_finder(stems))
        return pa.array(
            [clause_evidence(t.as_py(), finder[0]) for t in texts], pa.list_(pa.float64())
        )

    return evidence


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1, higher for toxic texts.

    Whole texts are read. NULL and empty texts get the score of texts without
    any insult. Other columns stay; a column ``score`` is replaced.
    """
    finder: list[ahocorasick.Automaton] = []

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not finder:
            finder.append(word_finder(model.stems))
        return pa.array(
            [toxicity_score(clause_evidence(t.as_py(), finder[0]), model) for t in texts],
            pa.float64(),
        )

    return docs.withColumn("score", score(F.col(text_column)))
