"""Learned quality rules: an ordered list of threshold conjunctions.

Every text is measured once, with column expressions only. Rules that
recognise low-quality documents are learned from labelled rows by
sequential covering and applied as one conditional expression, which a
reader can check line by line.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from boardlake.sources.tables import read_table

SEPARATORS = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
#: Rules are learned from this many labelled documents at most, chosen by a hash of their id.
TRAINING_ROWS = 20_000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is worked out once and not at each use."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more, the first time included.

    Most texts repeat none, which comparing the count of distinct window
    hashes shows. Else the windows are sorted by hash, each with its
    place, so equal ones are neighbours; each repeated window then adds
    the words up to the next one.
    """
    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def repeated(h: Column) -> Column:
        placed = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("place"))))
        places = _let(placed, lambda p: F.array_sort(F.filter(
            F.transform(p, lambda x, i: F.when(
                (x["hash"] == F.get(p, i + 1)["hash"]) | ((i > 0) & (x["hash"] == F.get(p, i - 1)["hash"])), x["place"])), lambda x: x.isNotNull())))
        steps = lambda p: F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(3)), F.lit(3)))
        return F.aggregate(_let(places, steps), F.lit(0).cast("long"), lambda total, n: total + n)

    return _let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(repeated(h)))


def measures(docs: DataFrame, keep: Column) -> DataFrame:
    """Counts of each row's text beside the column ``keep``; a null text counts as empty.

    ``n_dup_lines`` counts lines with a word that equal an earlier line;
    ``n_repeat_words`` the words in three-word windows found again.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, SEPARATORS + "+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    count = lambda characters: (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")
    by_words = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"), _repeated_words(w).alias("n_repeat_words")))
    by_lines = _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    kept = docs.select(keep).columns[0]
    measured = docs.select(keep, by_words.alias("w"), by_lines.alias("l"), count(SYMBOLS).alias("n_symbols"), count(".,;:!?").alias("n_marks"))
    return measured.select(kept, "w.*", "l.*", "n_symbols", "n_marks")


def ratios() -> dict[str, Column]:
    """What rules may test, from the columns of ``measures``; 0 for a text without words."""
    per = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(F.lit(0.0))
    return {
        "words": F.col("n_words").cast("double"),
        "word_length": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "repeated_lines": per("n_dup_lines", "n_lines"),
        "repeated_words": per("n_repeat_words", "n_words"),
        "marks_per_word": per("n_marks", "n_words"),
    }


@dataclass(frozen=True)
class Test:
    """``measure`` is above (or, if not ``above``, at most) ``threshold``."""

    measure: str
    above: bool
    threshold: float

    def of(self, value):
        return value > self.threshold if self.above else value <= self.threshold


def _covered(rule: list[Test], rows: dict[str, np.ndarray], n: int) -> np.ndarray:
    return reduce(np.logical_and, (t.of(rows[t.measure]) for t in rule), np.ones(n, bool))


def _precision(covered: np.ndarray, bad: np.ndarray) -> float:
    """Share of bad rows among the covered, drawn towards zero where few are covered."""
    return float((covered & bad).sum() / (covered.sum() + 2.0))


def _grow(rows: dict[str, np.ndarray], bad: np.ndarray, most_tests: int) -> list[Test]:
    """Add the test with the greatest information gain until only bad rows are covered."""
    rule, covered = [], np.ones(len(bad), bool)
    while len(rule) < most_tests and (covered & ~bad).any():
        hits, misses = int((covered & bad).sum()), int((covered & ~bad).sum())
        best, chosen = 1e-9, None
        for name, values in rows.items():
            order = np.argsort(values[covered], kind="stable")
            v, b = values[covered][order], bad[covered][order]
            ends = np.flatnonzero(np.diff(v) > 0)
            below = np.cumsum(b)[ends]
            for above, p, n in ((False, below, ends + 1 - below), (True, hits - below, misses - (ends + 1 - below))):
                gain = p * (np.log2(np.maximum(p, 1e-9) / np.maximum(p + n, 1)) - np.log2(max(hits, 1e-9) / (hits + misses)))
                if len(gain) and gain.max() > best:
                    best, k = float(gain.max()), int(gain.argmax())
                    chosen = Test(name, above, float((v[ends[k]] + v[ends[k] + 1]) / 2))
        if not chosen:
            break
        rule.append(chosen)
        covered &= chosen.of(rows[chosen.measure])
        if not (covered & bad).any():
            break
    return rule


def learn_rules(rows: dict[str, np.ndarray], bad: np.ndarray, most_rules: int = 12, most_tests: int = 4,
                least_precision: float = 0.9) -> list[list[Test]]:
    """Sequential covering: grow a rule on two thirds of the rows left, prune it on the rest, take away what it covers.

    A rule must find bad rows with ``least_precision`` among all that it
    covers; the first that doesn't ends the list. Without bad or without
    good rows the list is empty.
    """
    rules: list[list[Test]] = []
    left = np.ones(len(bad), bool)
    prune = np.arange(len(bad)) % 3 == 2
    while len(rules) < most_rules and (left & bad).any() and (~bad).any():
        some = {k: v[left & ~prune] for k, v in rows.items()}
        rule = _grow(some, bad[left & ~prune], most_tests)
        rest, rest_bad = {k: v[left & prune] for k, v in rows.items()}, bad[left & prune]
        score = lambda r: _precision(_covered(r, rest, len(rest_bad)), rest_bad)
        while len(rule) > 1 and score(rule[:-1]) >= score(rule):
            rule = rule[:-1]
        covered = left & _covered(rule, rows, len(bad))
        if not rule or (covered & bad).sum() < max(3, least_precision * covered.sum()):
            break
        rules.append(rule)
        left &= ~covered
    return rules


def fails_at_once() -> Column:
    """Under 50 words, or over half of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def accepted(rules: list[list[Test]]) -> Column:
    """The decision list over the columns of ``ratios``: the first rule that holds rejects, else the document is kept."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(reduce(Column.__and__, (t.of(F.col(t.measure)) for t in rule)), F.lit(False)).otherwise(verdict)
    return verdict


def fit(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> list[list[Test]]:
    """Learn rules from at most ``training_rows`` documents with a ``quality`` label of 0 or 1.

    Those that fail at once need no rule and are left out.
    """
    known = labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    # At most training_rows ids, so they go to the texts and no text moves.
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.struct("doc_id", "quality").alias("label"), "text")
    tests = ratios()
    rows = measures(labelled, F.col("label")).filter(~fails_at_once()).select("label.*", *(c.alias(k) for k, c in tests.items())).collect()
    rows.sort(key=lambda r: r["doc_id"])
    columns = {k: np.array([r[k] for r in rows], float) for k in tests}
    return learn_rules(columns, np.array([r["quality"] == 0 for r in rows], bool))


def judge(docs: DataFrame, labels: DataFrame, keep: Column | None = None, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Per row of ``docs``: ``keep`` (by default ``doc_id``), the measures of its text, ``base_failed`` and ``kept``.

    Texts of under 50 words, empty and null ones among them, and those
    with over half of their words in repeated windows fail at once; the
    learned rules judge the others. Repeated rows get the same verdict.
    """
    rules = fit(docs, labels, training_rows)
    measured = measures(docs, keep if keep is not None else F.col("doc_id"))
    named = measured.select("*", *(c.alias(k) for k, c in ratios().items()), fails_at_once().alias("base_failed"))
    return named.select(*measured.columns, "base_failed", (~F.col("base_failed") & accepted(rules)).alias("kept"))


def accepted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The whole rows of ``docs`` that pass."""
    return judge(docs, labels, F.struct("*").alias("row")).filter("kept").select("row.*")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by rules learned from the ``labels`` table."""
    verdicts = judge(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return verdicts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
