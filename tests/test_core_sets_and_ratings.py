"""Core sets against all subsets of every board, and ratings against Newton's method on one machine."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from boardlake.operators import core_sets, ratings
from boardlake.plans import analytics, silver

PLACES = "gameId long, puuid string, placement long"
UNITS = "gameId long, puuid string, character_id string"


def every_core(units, places, percent=2):
    """Stats of each set of three or more characters, counted board by board."""
    boards = defaultdict(set)
    for game, player, character in units:
        if None not in (game, player, character) and (game, player) in places:
            boards[game, player].add(character)
    held = defaultdict(list)
    for key, characters in boards.items():
        for size in range(3, len(characters) + 1):
            for core in combinations(sorted(characters), size):
                held[core].append(places[key])
    found = {}
    for core, seen in held.items():
        known = [p for p in seen if p is not None]
        if 100 * len(seen) >= percent * len(boards):
            found["+".join(core)] = (len(core), len(seen), sum(known) / len(known) if known else None, sum(p <= 4 for p in known) / len(seen))
    return found


def cores(df):
    return {r["core"]: tuple(r)[1:] for r in df.collect()}


def test_core_sets_of_stored_games_are_whole(spark, odd_dir):
    units = [(r.gameId, r.puuid, r.character_id) for r in silver.silver_units(spark, odd_dir).collect()]
    places = {(r.gameId, r.puuid): r.placement for r in silver.silver_participants(spark, odd_dir, ["placement"]).collect()}
    expected = every_core(units, places)
    found = cores(analytics.unit_core_sets(spark, odd_dir))
    assert found.keys() == expected.keys() and expected
    assert all(found[c] == pytest.approx(expected[c]) for c in expected)


def test_core_sets_at_the_threshold(spark):
    # Made-up boards: of 150, three hold A to D and two hold A, B and E.
    held = {0: "ABCD", 1: "ABCD", 2: "DCBAA", 3: "ABE", 4: "ABE"}
    units = [(g, "p", c) for g in range(150) for c in held.get(g, "Z")] + [(0, None, "A"), (0, "p", None)]
    places = [(g, "p", None if g < 3 else 1) for g in range(150)]
    found = cores(core_sets.unit_core_sets(spark.createDataFrame(units, UNITS), spark.createDataFrame(places, PLACES)))
    assert found == {"A+B+C": (3, 3, None, 0.0), "A+B+D": (3, 3, None, 0.0), "A+C+D": (3, 3, None, 0.0),
                     "B+C+D": (3, 3, None, 0.0), "A+B+C+D": (4, 3, None, 0.0)}


def test_no_boards_have_no_core_sets(spark):
    assert cores(core_sets.unit_core_sets(spark.createDataFrame([], UNITS), spark.createDataFrame([], PLACES))) == {}


def exact_ratings(rows):
    """The same strengths by Newton's method over the full matrix of players."""
    games = defaultdict(list)
    for game, player, place in rows:
        if None not in (game, player, place):
            games[game].append((player, place))
    games = [g for g in games.values() if len(g) > 1]
    played = Counter(player for g in games for player, _ in g)
    index = {player: i for i, player in enumerate(sorted(played))}
    pairs = [(index[p], index[q], (a < b) + (a == b) / 2) for g in games for (p, a), (q, b) in combinations(g, 2)]
    first, second, won = (np.array(x) for x in zip(*pairs))
    strength = np.zeros(len(index))
    for _ in range(50):
        chance = 1 / (1 + np.exp(strength[second] - strength[first]))
        slope, curve = -strength, np.eye(len(index))
        np.add.at(slope, first, won - chance)
        np.add.at(slope, second, chance - won)
        for i, j, sign in ((first, first, 1), (second, second, 1), (first, second, -1), (second, first, -1)):
            np.add.at(curve, (i, j), sign * chance * (1 - chance))
        strength = strength + np.linalg.solve(curve, slope)
    return {p: (1500 + 400 * strength[i] / math.log(10), played[p]) for p, i in index.items()}


def check_ratings(df, rows):
    expected, found = exact_ratings(rows), {r.puuid: (r.rating, r.games_rated) for r in df.collect()}
    assert found.keys() == expected.keys()
    for player, (rating, games) in expected.items():
        assert found[player][0] == pytest.approx(rating, rel=5e-4) and found[player][1] == games


def test_ratings_of_stored_games(spark, sf001):
    rows = [tuple(r) for r in silver.silver_participants(spark, sf001, ["placement"]).select("gameId", "puuid", "placement").collect()]
    check_ratings(analytics.placement_strength_ratings(spark, sf001), rows)


def test_ratings_with_ties_nulls_and_a_long_chain(spark):
    # Made-up games: p0 beats p1, p1 beats p2 and so on; some tie, some lack a field, one has a single player.
    rows = [row for g in range(40) for row in ((g, f"p{g}", 1), (g, f"p{g + 1}", 2))]
    rows += [(100, "p0", 3), (100, "p5", 3), (100, None, 1), (101, "alone", 1), (None, "p1", 1), (None, "p2", 2), (102, "p3", None), (102, "p4", 1)]
    check_ratings(ratings.placement_strength_ratings(spark.createDataFrame(rows, PLACES)), rows)


def test_no_games_have_no_ratings(spark):
    assert ratings.placement_strength_ratings(spark.createDataFrame([], PLACES)).collect() == []


def test_steps_shuffle_numbers_instead_of_names(spark, monkeypatch):
    step, types = ratings._expected_wins, []

    def watched(rows, strengths):
        types.extend(kind for frame in (rows, strengths) for _, kind in frame.dtypes)
        return step(rows, strengths)

    monkeypatch.setattr(ratings, "_expected_wins", watched)
    rows = [(1, "a", 1), (1, "b", 2), (2, "a", 2), (2, "c", 1)]
    check_ratings(ratings.placement_strength_ratings(spark.createDataFrame(rows, PLACES)), rows)
    assert types and "string" not in types
