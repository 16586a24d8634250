"""Find and collapse stretches of text that repeat with a period.

A run is a stretch of words in which each word equals the one a period
before it, at least three periods long. Such a stretch starts with
squares, two equal halves side by side, and squares are caught by dyadic
blocks: once a block of 8, 16, 32 ... words is complete, a catcher waits
for the same words to come again one to two block lengths later. If they
do, the suffixes that end there are compared on, until the second half is
complete. The square is then carried on in both directions for as long as
the period holds, which merges all squares of a run.

A level has one block for each of its lengths, and a block waits for one
length of words, so every word is compared once on each level. The words
of a batch are appended at once: a catcher's comparisons are one row of a
matrix, and all catchers of a level advance together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from boardlake.llm import arrow_text
from boardlake.llm.word_runs import Words, powers

#: A run has at least this many words and this many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: A run of 24 words holds a stretch of 16 words that come again, and so a whole block of 8.
FIRST_BLOCK = 8
FACTOR = 0xD6E8FEB86659FD93


class Suffixes:
    """Compares stretches of words by their hashes."""

    def __init__(self, words: Words):
        self.words = words.hashes
        self.powers = powers(FACTOR, len(self.words) + 1)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.words * self.powers[:len(self.words)])))

    def equal(self, a: np.ndarray, distance: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the ``length`` words from each ``a`` come again ``distance`` words later."""
        b = a + distance
        return (self.sums[a + length] - self.sums[a]) * self.powers[distance] == self.sums[b + length] - self.sums[b]

    def reach(self, a: np.ndarray, distance: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """How many words from ``a`` on (or before it, with a step of -1) come again ``distance`` words later, up to ``most``."""
        low, high = np.zeros(len(a), np.int64), most.copy()
        while (low < high).any():
            half = (low + high + 1) // 2
            same = self.equal(a if step > 0 else a - half, distance, half)
            low, high = np.where(same, half, low), np.where(same, high, half - 1)
        return low


def caught(suffixes: Suffixes, size: int, row_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` words that come again, as (start, distance).

    ``row_starts`` has the first word of each word's row. Of the blocks of
    one row that follow each other and come again at one distance, only
    the first is given.
    """
    n = len(suffixes.words) // size
    blocks, starts = np.arange(n) * size, np.arange(max(len(suffixes.words) - size + 1, 0))
    hashes = np.zeros(n * size, np.uint64)
    hashes[:len(starts)] = (suffixes.sums[starts + size] - suffixes.sums[starts]) * powers(pow(FACTOR, -1, 2**64), len(starts))
    table, continued = hashes.reshape(n, size), (blocks - size >= row_starts[blocks])[1:, None]
    found = []
    # The first catchers also wait for periods shorter than their block.
    for later in (0, 1) if size == FIRST_BLOCK else (1,):
        same = table[later:] == table[:n - later, :1]
        if not later:
            same[:, 0] = False
        same[1:] &= ~(same[:-1] & continued[:len(same) - 1])
        block, word = np.nonzero(same)
        found.append((blocks[block], word + later * size))
    return tuple(np.concatenate(x) for x in zip(*found))


def smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Of runs (start, end, period) over the same words, the one of the smallest period; by start, then period."""
    runs = runs[:, np.lexsort((runs[2], runs[1], runs[0]))]
    new = np.ones(runs.shape[1], bool)
    new[1:] = (runs[:2, 1:] != runs[:2, :-1]).any(axis=0)
    runs = runs[:, new]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def find_runs(words: Words) -> np.ndarray:
    """The runs of all rows as (start, end, period), by start, then period; words are numbered over all rows."""
    suffixes, found, size = Suffixes(words), [np.empty((3, 0), np.int64)], FIRST_BLOCK
    row = words.rows()
    row_starts, row_ends = words.offsets[:-1][row], words.offsets[1:][row]
    long_enough = lambda runs: runs[1] - runs[0] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * runs[2])
    while size * LEAST_PERIODS <= np.diff(words.offsets).max(initial=0):
        at, period = caught(suffixes, size, row_starts)
        whole = at + 2 * period <= row_ends[at]
        at, period = at[whole], period[whole]
        square = suffixes.equal(at, period, period)
        at, period = at[square], period[square]
        start = at - suffixes.reach(at, period, at - row_starts[at], -1)
        end = at + period + suffixes.reach(at, period, row_ends[at] - at - period, 1)
        runs = np.stack((start, end, period))
        found.append(runs[:, long_enough(runs)])
        size *= 2
    runs = np.concatenate(found, axis=1)
    while True:
        named = smallest_periods(runs)
        # Hashes of different stretches can agree in texts built for it, so the words have the last say.
        wrong = [k for k, (start, end, period) in enumerate(named.T) if (words.hashes[start:end - period] != words.hashes[start + period:end]).any()]
        if not wrong:
            return named
        true = []
        for start, end, period in named[:, wrong].T:
            breaks = start + np.flatnonzero(words.hashes[start:end - period] != words.hashes[start + period:end])
            true.append(np.stack((np.append(start, breaks + 1), np.append(breaks, end - period) + period, np.full(len(breaks) + 1, period))))
        true = np.concatenate(true, axis=1)
        false = (runs[:, None] == named[:, wrong][:, :, None]).all(axis=0).any(axis=0)
        runs = np.concatenate((runs[:, ~false], true[:, long_enough(true)]), axis=1)


def collapsed(words: Words, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows' words without those that a run repeats, joined by single spaces, as bytes and the offsets of rows."""
    change, (start, end, period) = np.zeros(len(words.hashes) + 1, np.int64), runs
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    keep = np.cumsum(change[:-1]) == 0
    edges = np.zeros(len(words.data) + 1, np.int8)
    edges[words.starts[keep]] += 1
    # A kept word brings the character behind it along, unless it is the last one kept of its row.
    row = words.rows()[keep]
    inner = np.ones(len(row), bool)
    inner[:-1], inner[-1:] = row[1:] == row[:-1], False
    ends = words.ends[keep]
    np.add.at(edges, ends + inner, -1)
    inside = np.cumsum(edges[:-1], dtype=np.int8) > 0
    data = words.data.copy()
    data[ends[inner]] = 32
    sizes = np.bincount(row, ends + inner - words.starts[keep], len(words.offsets) - 1).astype(np.int64)
    return data[inside], np.concatenate(([0], np.cumsum(sizes)))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``runs`` (start, length, period) and ``collapsed``.

    ``runs`` are the stretches of at least 24 words and three periods that
    no word next to them carries on, by start, then period; words are
    numbered from 0. ``collapsed`` has the text's words joined by spaces,
    without those that follow the first period of a run. Null and empty
    texts have no runs and an empty ``collapsed``.
    """

    def run(batches):
        for part in arrow_text.slices(batches, "text"):
            words = Words(part["text"])
            found = find_runs(words)
            data, offsets = collapsed(words, found)
            start, end, period = found
            row = words.rows()[start]
            columns = [pa.array(x) for x in (start - words.offsets[row], end - start, period)]
            runs = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)), pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays([part["doc_id"], runs, arrow_text.binary(data, offsets).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_summary(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: how many runs it has, the one with the most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first is shown, then the one of
    the smaller period; without runs its four columns are null.
    """
    more_periods = lambda x, y: x["length"] * y["period"] > y["length"] * x["period"]
    # Runs are in order, so a later one has to be better.
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more_periods(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return without_repeats(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
