"""Standings against a look-up of every leaderboard for every game."""

import datetime

import pytest

from boardlake.operators.standings import standings_at_games
from boardlake.plans import ladder, silver
from boardlake.sources.tables import read_table

EPOCH = datetime.datetime(1970, 1, 1)


def expected(boards, matches, participants):
    created = {r["gameId"]: EPOCH + datetime.timedelta(milliseconds=r["gameCreation"]) for r in matches if r["gameId"] is not None and r["gameCreation"] is not None}
    out = set()
    for r in participants:
        if r["gameId"] not in created or r["puuid"] is None:
            continue
        found = []
        for tier in {b["tier"] for b in boards}:
            before = [b for b in boards if b["tier"] == tier and b["ingestion_timestamp"] <= created[r["gameId"]]]
            if before:
                board = max(before, key=lambda b: (b["ingestion_timestamp"], b["source_file"]))
                points = [e["leaguePoints"] for e in board["entries"] if e["puuid"] == r["puuid"]]
                found += [(board["ingestion_timestamp"], board["source_file"], tier, points[0])] if points else []
        _, source, tier, points = max(found, default=(None,) * 4)
        out.add((r["gameId"], r["puuid"], r["placement"], tier, points, source))
    return out


@pytest.mark.parametrize("name", ["sf01", "odd_dir"])
def test_stored_tables(spark, request, name):
    folder = request.getfixturevalue(name)
    rows = lambda df: [r.asDict(recursive=True) for r in df.collect()]
    want = expected(rows(read_table(spark, folder, "leaderboards")), rows(silver.silver_matches(spark, folder)), rows(silver.silver_participants(spark, folder)))
    got = ladder.participant_standing_at_game(spark, folder).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert any(r.tier for r in got)


def test_changes_of_leaderboards(spark):
    day, hour = datetime.datetime(2026, 9, 1), datetime.timedelta(hours=1)
    boards = [("HIGH", day, "h1", [("a", 5), ("a", 9)]), ("HIGH", day + 30 * hour, "h2", [("b", 1)]), ("LOW", day + hour, "l1", [("a", 3)]), ("LOW", day + hour, "l0", [("a", 4)])]
    millis = lambda at: int((at - EPOCH).total_seconds() * 1000)
    games = {1: day - hour, 2: day, 3: day + hour, 4: day + 30 * hour, 5: day + 300 * hour}
    frames = (spark.createDataFrame(boards, "tier string, ingestion_timestamp timestamp, source_file string, entries array<struct<puuid string, leaguePoints long>>"),
              spark.createDataFrame([(g, millis(at)) for g, at in games.items()] + [(6, None), (None, 0)], "gameId long, gameCreation long"),
              spark.createDataFrame([(g, p, 1) for g in (*games, 6, None) for p in ("a", "b", None)], "gameId long, puuid string, placement long"))
    got = {(r.gameId, r.puuid): r.league_points for r in standings_at_games(*frames).collect()}
    assert got == {(1, "a"): None, (2, "a"): 5, (3, "a"): 3, (4, "a"): 3, (5, "a"): 3, (1, "b"): None, (2, "b"): None, (3, "b"): None, (4, "b"): 1, (5, "b"): 1}
    assert standings_at_games(frames[0], frames[1].limit(0), frames[2]).count() == 0
