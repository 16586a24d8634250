"""Score texts for toxicity with a weighted grammar of clauses.

Small finite-state machines read a clause word by word, each what the one
before it says: the first marks what a negation denies, the others watch
for reported speech, for insults and for threats to somebody. Their
composition says in which context an insult or a threat stands, and the
context decides how much it counts.

Insults and the weights of contexts are learned from labelled documents;
the short lists below only hold words of grammar.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import product

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from boardlake.llm import arrow_text
from boardlake.sources.tables import read_table

#: Labelled documents that are learned from at most, chosen by a hash of their id.
TRAINING_ROWS = 20_000
TOXIC_FROM = 0.3
#: Learned insults are whole words or, marked *, the first letters of words.
STEM_LETTERS = (4, 5, 6)

#: Words of English, German, Spanish and French by their part in a clause.
GRAMMAR = {
    "target": "you your he she they him her them du dich dir ihr euch sie tú tu te usted ustedes él ella ellos vous toi il elle ils elles",
    "negation": "not no never isn't aren't don't nicht kein keine nie nunca jamás ni pas jamais aucun",
    "report": "said says say told called calls wrote quoted sagte sagt nannte schrieb dijo dice llamó escribió dit disait appelé écrit",
    "threat": "kill hurt destroy beat burn shoot töten umbringen schlagen verbrennen matar golpear quemar destruir tuer frapper brûler détruire",
}
PART_OF = {word: part for part, words in GRAMMAR.items() for word in words.split()}
CLAUSES = re.compile(r"[.!?;:,\n]+")
WORDS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


@dataclass(frozen=True)
class Machine:
    """Moves from state to state as parts of a clause come in; parts that ``moves`` lacks lead to ``other``.

    It hands each part on to the next machine, as ``says`` renames it.
    """

    moves: dict[tuple[int, str], int]
    other: dict[int, int] = field(default_factory=dict)
    says: dict[tuple[int, str], str] = field(default_factory=dict)

    def step(self, state: int, part: str) -> tuple[int, str]:
        return self.moves.get((state, part), self.other.get(state, state)), self.says.get((state, part), part)


#: A negation reaches the next words, and denies an insult or a threat among them.
NEGATION = Machine({(s, "negation"): 3 for s in range(4)}, {3: 2, 2: 1, 1: 0}, {(s, part): f"denied {part}" for s in (2, 3) for part in ("insult", "threat")})
REPORT = Machine({(0, "report"): 1})
#: An insult (1) is one to somebody (3) if the clause has a target (2), before or after it.
INSULT = Machine({(0, "insult"): 1, (0, "denied insult"): 1, (0, "target"): 2, (1, "target"): 3, (2, "insult"): 3, (2, "denied insult"): 3})
#: A threat (1) becomes one to somebody (2) once its target follows, a denied one (3) likewise (4).
THREAT = Machine({(0, "threat"): 1, (3, "threat"): 1, (4, "threat"): 1, (1, "target"): 2, (0, "denied threat"): 3, (3, "target"): 4})
MACHINES = (NEGATION, REPORT, INSULT, THREAT)


def compose(machines: tuple[Machine, ...]) -> dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], str]]:
    """One machine whose state is the states of all, as a table of the moves that can happen and what the last one says."""
    parts, start = [*GRAMMAR, "insult", "word"], (0,) * len(machines)
    table, todo, seen = {}, [start], {start}
    while todo:
        state = todo.pop()
        for part in parts:
            after, said = [], part
            for machine, s in zip(machines, state):
                s, said = machine.step(s, said)
                after.append(s)
            table[state, part] = tuple(after), said
            if tuple(after) not in seen:
                seen.add(tuple(after))
                todo.append(tuple(after))
    return table


MOVES = compose(MACHINES)
#: What a clause may hold: an insult, targeted or not, denied or not, reported or not; and a threat to somebody, denied or not, reported or not.
INSULTS = [*product((0, 1), repeat=3)]
CONTEXTS = [*INSULTS, *(("threat", denied, reported) for denied, reported in product((0, 1), repeat=2))]
#: Weights of the contexts before any label is seen.
USUAL = np.array([1 + 0.5 * t - 0.6 * n - 0.4 * r for t, n, r in INSULTS] + [1 - 0.8 * n - 0.4 * r for _, n, r in CONTEXTS[len(INSULTS):]])
THREAT_WEIGHT = 4.0


def read_clause(clause: str, weigh) -> np.ndarray:
    """The weight that a clause adds to each context; ``weigh`` gives an insult's weight, else 0."""
    state, found, out = (0,) * len(MACHINES), [], np.zeros(len(CONTEXTS))
    for word in WORDS.findall(clause):
        weight = weigh(word)
        state, said = MOVES[state, "insult" if weight else PART_OF.get(word, "word")]
        if weight:
            found.append((weight, int(said == "denied insult")))
    _, reported, insult, threat = state
    for weight, denied in found:
        out[CONTEXTS.index((int(insult == 3), denied, reported))] += weight
    if threat in (2, 4):
        out[CONTEXTS.index(("threat", int(threat == 4), reported))] += THREAT_WEIGHT
    return out


class Grammar:
    """Reads texts with a set of learned insults."""

    def __init__(self, insults: dict[str, float]):
        self.insults = insults
        self.finder = ahocorasick.Automaton()
        for term in {*(t.removesuffix("*") for t in insults), *GRAMMAR["threat"].split()}:
            self.finder.add_word(term, len(term))
        self.finder.make_automaton()

    def weigh(self, word: str) -> float:
        return max(self.insults.get(word, 0.0), *(self.insults.get(word[:n] + "*", 0.0) for n in STEM_LETTERS if len(word) >= n), 0.0)

    def read(self, text: str) -> np.ndarray:
        """The weight of each context over the whole text. Only clauses that hold a term are read word by word."""
        text = text.lower()
        out, done = np.zeros(len(CONTEXTS)), -1
        for last, length in self.finder.iter(text):
            start = last - length + 1
            if start < done or start and text[start - 1].isalpha():
                continue
            begin = max(text.rfind(mark, done if done > 0 else 0, start) for mark in ".!?;:,\n") + 1
            begin = max(begin, done, 0)
            end = CLAUSES.search(text, last + 1)
            done = end.end() if end else len(text)
            out += read_clause(text[begin:done], self.weigh)
        return out


@dataclass(frozen=True)
class Model:
    """Insults with their weights, the weights of contexts, and the log odds of a text without any."""

    insults: tuple[tuple[str, float], ...]
    contexts: tuple[float, ...]
    bias: float


@lru_cache(maxsize=1)
def _grammar(insults: tuple[tuple[str, float], ...]) -> Grammar:
    return Grammar(dict(insults))


def learn_insults(labelled: DataFrame, n_toxic: int, n_clean: int) -> dict[str, float]:
    """Words and word beginnings that mark toxic documents, weighted by log odds.

    A term must be so much commoner in toxic documents that chance would
    hardly produce one such term among all. ``labelled`` is a bounded
    sample, so the list doesn't grow with the corpus.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0))
    stems = [F.transform(F.filter(words, lambda w: F.length(w) > n), lambda w: F.concat(F.substring(w, 1, n), F.lit("*"))) for n in STEM_LETTERS]
    terms = labelled.select("toxic", F.explode(F.array_distinct(F.concat(words, *stems))).alias("term"))
    counts = terms.groupBy("term").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")).filter("t >= 3")
    t, c, share = F.col("t"), F.col("c"), n_toxic / (n_toxic + n_clean)
    part = lambda n, p: F.when(n > 0, n * F.log(n / ((t + c) * p))).otherwise(0.0)
    weight = F.log((t + 0.5) / (n_toxic + 1)) - F.log((c + 0.5) / (n_clean + 1))
    sure = counts.select("term", weight.alias("weight"), (part(t, share) + part(c, 1 - share)).alias("evidence"))
    # Evidence of 16 (in nats) comes up by chance less than once in some million terms.
    return {r["term"]: r["weight"] for r in sure.filter("weight > 4 and evidence > 16").collect()}


def fit_contexts(found: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression of the labels on the contexts' weights, drawn towards ``USUAL``."""
    x = np.column_stack([found, np.ones(len(found))])
    prior = np.append(USUAL, math.log((toxic.sum() + 0.5) / ((~toxic).sum() + 0.5)) if len(toxic) else -2.0)
    pull = np.append(np.full(len(USUAL), 20.0), 0.1)
    w = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - toxic) + pull * (w - prior)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), slope)
        w -= np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-6:
            break
    return np.maximum(w[:-1], 0.05), float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Model:
    """Learn from at most ``training_rows`` documents with a ``toxic`` label of 0 or 1.

    Without any toxic or any clean document there are no insults, and
    every text gets a low score.
    """
    known = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # At most training_rows ids, so they go to the texts and no text moves.
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    labelled = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))
    n = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    insults = learn_insults(labelled, n[1], n[0]) if len(n) == 2 else {}
    terms = tuple(sorted(insults.items()))
    rows = _read(labelled, terms, "toxic int").collect()
    found = np.array([r["found"] for r in rows]).reshape(-1, len(CONTEXTS))
    weights, bias = fit_contexts(found, np.array([r["toxic"] == 1 for r in rows], bool))
    return Model(terms, tuple(weights.tolist()), min(bias, -2.0))


def _read(docs: DataFrame, insults: tuple[tuple[str, float], ...], kept: str) -> DataFrame:
    """Replace ``text`` by ``found``, the weight of each context in it; ``kept`` declares the other column."""
    shared = docs.sparkSession.sparkContext.broadcast(insults)
    name = kept.split()[0]

    def run(batches):
        grammar = _grammar(shared.value)
        for part in arrow_text.slices(batches, "text"):
            found = [grammar.read(t) for t in arrow_text.texts(part, "text")]
            offsets = np.arange(len(found) + 1) * len(CONTEXTS)
            yield pa.RecordBatch.from_arrays([part[name], arrow_text.ragged(np.concatenate(found), offsets)], [name, "found"])

    return docs.select(name, "text").mapInArrow(run, f"{kept}, found array<double>")


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``score`` from 0 to 1; null and empty texts get the lowest one."""
    odds = F.lit(model.bias)
    for i, weight in enumerate(model.contexts):
        odds = odds + F.col("found")[i] * weight
    return _read(docs, model.insults, "doc_id long").select("doc_id", (1 / (1 + F.exp(-odds))).alias("score"))


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, which no label is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn from the labels that aren't held out, then score every document."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = fit(docs, labels.filter(~held_out(F.col("doc_id"))))
    return score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
