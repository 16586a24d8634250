"""Reports on players and boards against plain Python over the same rows."""

import json
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from boardlake.operators import adjusted, ladder_players
from boardlake.plans import analytics, collection, ladder, silver


@pytest.fixture(params=["sf01", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def standings(entries, queue=None):
    """The latest entry of each player, by queue or of one queue."""
    rows = [e for e in entries if e.puuid is not None and queue in (None, e.queue)]
    rows.sort(key=lambda e: (-e.snapshot_ts.timestamp(), e.page, e.position, e.tier, e.division))
    found = {}
    for e in rows:
        found.setdefault((e.queue, e.puuid), (e.entry_tier, e.rank, e.leaguePoints))
    return found


def test_player_overview(spark, folder):
    entries = ladder.ladder_snapshot_entries(spark, folder).collect()
    solo = {p: s for (_, p), s in standings(entries, "RANKED_SOLO_5x5").items()}
    mastery = defaultdict(list)
    for r in collection.champion_mastery_rows(spark, folder).collect():
        mastery[r.puuid].append((r.championId, r.championPoints))
    points = {r.puuid: (json.loads(r.body).get("totalPoints") or {}).get("current") for r in collection.lol_challenges_collection(spark, folder).collect()
              if r.body.lstrip().startswith("{")}
    got = ladder.lol_player_overview(spark, folder).collect()
    assert {r.puuid for r in got} == {e.puuid for e in entries} - {None} and len(got) == len({r.puuid for r in got})
    for r in got:
        known = [(-p, c) for c, p in mastery[r.puuid] if None not in (c, p)]
        points_known = [p for _, p in mastery[r.puuid] if p is not None]
        totals = (len({c for c, _ in mastery[r.puuid]} - {None}), sum(points_known) if points_known else None, min(known)[1] if known else None)
        assert tuple(r)[1:4] == solo.get(r.puuid, (None,) * 3)
        assert tuple(r)[4:7] == (totals if mastery[r.puuid] else (None,) * 3)
        assert r.challenge_points == points.get(r.puuid)


def test_overall_ranks(spark, folder):
    place = lambda names, name: names.index(name) if name in names else len(names)
    queues = defaultdict(dict)
    for (queue, player), s in standings(ladder.ladder_snapshot_entries(spark, folder).collect()).items():
        queues[queue][player] = (place(ladder_players.TIERS, s[0]), place(ladder_players.DIVISIONS, s[1]), -s[2])
    got = ladder.ladder_overall_rank(spark, folder).collect()
    assert len(got) == sum(map(len, queues.values()))
    for r in got:
        others = queues[r.queue]
        assert r.place == 1 + sum(o < others[r.puuid] for o in others.values())
        assert r.top_share == r.place / len(others)


def test_challenge_benchmarks(spark, folder):
    solo = {p: s[0] for (_, p), s in standings(ladder.ladder_snapshot_entries(spark, folder).collect(), "RANKED_SOLO_5x5").items()}
    sizes, found = Counter(), defaultdict(dict)
    for r in collection.lol_challenges_collection(spark, folder).collect():
        tier, document = solo.get(r.puuid), json.loads(r.body)
        sizes[tier] += 1
        for c in (document.get("challenges") if isinstance(document, dict) else None) or []:
            if c and c.get("challengeId") is not None:
                values = found[c["challengeId"], tier]
                values[r.puuid] = max((v for v in (values.get(r.puuid), c.get("value")) if v is not None), default=None)
    want = {k: (len(v), len(v) / sizes[k[1]], statistics.median(x) if (x := [a for a in v.values() if a is not None]) else None) for k, v in found.items()}
    got = ladder.challenge_benchmarks(spark, folder).collect()
    assert len(got) == len(want) and {(r.challengeId, r.tier): tuple(r)[2:] for r in got} == want


def test_head_to_head(spark, folder):
    played = {r.gameId: r.game_datetime for r in silver.silver_matches(spark, folder).collect()}
    games = defaultdict(list)
    for r in silver.silver_participants(spark, folder, ["placement"]).collect():
        if r.gameId is not None and r.puuid is not None:
            games[r.gameId].append((r.puuid, r.placement))
    want = defaultdict(lambda: [0, 0, 0, None])
    for game, rows in games.items():
        for (a, x), (b, y) in combinations(sorted(rows, key=lambda r: r[0]), 2):
            pair, both = want[a, b], None not in (x, y)
            pair[0] += 1
            pair[1] += both and x < y
            pair[2] += both and y < x
            pair[3] = max((t for t in (pair[3], played.get(game)) if t is not None), default=None)
    got = analytics.player_head_to_head(spark, folder).selectExpr("player_a", "player_b", "games", "a_ahead", "b_ahead", "unix_millis(last_met)").collect()
    assert len(got) == len(want) and {tuple(r)[:2]: list(r)[2:] for r in got} == want


def fitted(boards):
    """The same fit by solving its equations whole."""
    pieces = sorted({p for _, held in boards for p in held})
    x = np.array([[1.0] + [p in held for p in pieces] for _, held in boards], float)
    y = np.array([placement for placement, _ in boards])
    w = np.linalg.solve(x.T @ x + np.diag([0.0] + [1.0] * len(pieces)), x.T @ y)[1:]
    share = x[:, 1:].mean(axis=0)
    return dict(zip(pieces, y.mean() + w * (1 - share)))


def test_adjusted_placement(spark, folder):
    boards = adjusted.boards_with_pieces(silver.silver_participants(spark, folder, ["placement"]), silver.silver_units(spark, folder), silver.silver_unit_items(spark, folder))
    want = fitted([(r.placement, set(r.pieces)) for r in boards.collect()])
    got = analytics.board_adjusted_placement(spark, folder).collect()
    assert {f"{r.kind}:{r.name}": r.adjusted_placement for r in got} == pytest.approx(want, rel=1e-5)


def test_adjusted_placement_of_few_boards(spark):
    frame = lambda rows: spark.createDataFrame(rows, "placement double, pieces array<string>")
    rows = [(1.0, ["unit:a", "unit:b"]), (8.0, ["unit:a"]), (4.0, ["unit:a", "item:x y"]), (4.0, ["unit:a"])]
    got = {f"{r.kind}:{r.name}": r.adjusted_placement for r in adjusted.adjusted_placement(frame(rows)).collect()}
    assert got == pytest.approx(fitted(rows))
    assert [r.adjusted_placement for r in adjusted.adjusted_placement(frame([(3.0, ["unit:a"]), (3.0, [])])).collect()] == [3.0]
    assert adjusted.adjusted_placement(frame([(3.0, [])])).count() == adjusted.adjusted_placement(frame([])).count() == 0
