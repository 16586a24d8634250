"""Loads, stores and published tables: what they hold, and that running them again changes nothing.

All documents and answers that are not read from tables are made up for these tests.
"""

import datetime
import json
from collections import Counter

import pytest

from boardlake.operators import silver
from boardlake.plans import collection, match_lake, player_lake, publish
from boardlake.session import new_run_dir
from boardlake.sources.tables import read_table


def table(spark, folder, name):
    return [r.asDict() for r in read_table(spark, folder, name).collect()]


def parsed(body):
    try:
        return json.loads(body or "")
    except ValueError:
        return None


def usable(route, status, body):
    value = parsed(body)
    kind = {"match_details": dict, "match_history": list}.get(route, object)
    return status == 200 and isinstance(value, kind) and bool(value)


@pytest.fixture(params=["sf01", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_updated_lake_holds_old_and_new_games(spark, folder):
    bronze = read_table(spark, folder, "match_details")
    new = {r.match_id: r for r in collection.bronze_match_rows(spark, folder).collect()}
    got = {r.gameId: r for r in match_lake.match_lake_update(spark, folder).collect()}
    old = {r.gameId for r in silver.silver_matches(bronze).collect()}
    assert set(got) == (old | {r.game_id for r in new.values()}) - {None}
    for r in new.values():
        if r.game_id not in old | {None}:
            assert got[r.game_id].added and got[r.game_id].participants <= r.participants and got[r.game_id].units <= r.units
    for name in ("participants", "units", "unit_items", "traits"):
        rows = Counter(r.gameId for r in getattr(silver, f"silver_{name}")(bronze).select("gameId").collect())
        assert all(r[name] == rows[g] for g, r in got.items() if not r.added)
    assert sorted(map(tuple, match_lake.bronze_match_load(spark, folder).collect())) == sorted(map(tuple, new.values()))


def test_schema_profile(spark, folder):
    documents, occurrences = Counter(), Counter()
    names = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "number"}

    def walk(value, path, found):
        members = value.items() if isinstance(value, dict) else []
        below = [(f"{path}.{k}".lstrip("."), v) for k, v in members] + [(f"{path}[]", v) for v in value if isinstance(value, list)]
        for where, member in below:
            found[where, names[type(member)]] += 1
            if isinstance(member, (dict, list)):
                walk(member, where, found)

    for r in table(spark, folder, "match_responses"):
        if usable("match_details", r["status"], r["body"]):
            found = Counter()
            walk(parsed(r["body"]), "", found)
            documents.update(found.keys())
            occurrences.update(found)
    got = match_lake.match_schema_profile(spark, folder).collect()
    assert {(r.path, r.type): (r.documents, r.occurrences) for r in got} == {k: (n, occurrences[k]) for k, n in documents.items()}


def test_published_snapshots(spark, folder):
    path = new_run_dir(spark, "snapshot-test")
    got = {r.name: (json.loads(r.content), r.elements) for r in publish.snapshot_publish(spark, folder, path).collect()}
    from boardlake.plans.ladder import ladder_snapshot_entries
    scans = {}
    for r in sorted(ladder_snapshot_entries(spark, folder).collect(), key=lambda r: (r.page, r.position)):
        scans.setdefault("_".join([r.queue, r.tier, r.division, r.snapshot_id]), []).append(r)
    boards = {}
    for r in sorted(table(spark, folder, "leaderboards"), key=lambda r: (r["ingestion_timestamp"], r["source_file"])):
        boards[r["source_file"].rsplit("/", 1)[1].removesuffix(".json")] = r
    assert set(got) == {f"raw/lol/{f}/{k}.json" for f in ("rank", "puuids") for k in scans} | {f"raw/tft/{f}/{k}.json" for f in ("rank", "puuids") for k in boards}
    for k, rows in scans.items():
        content, n = got[f"raw/lol/rank/{k}.json"]
        assert n == len(rows) and [(e["puuid"], e["leaguePoints"], e["tier"]) for e in content] == [(r.puuid, r.leaguePoints, r.entry_tier) for r in rows]
        assert got[f"raw/lol/puuids/{k}.json"] == (sorted({r.puuid for r in rows}), len({r.puuid for r in rows}))
    for k, r in boards.items():
        content, n = got[f"raw/tft/rank/{k}.json"]
        assert n == len(r["entries"]) == len(content["entries"]) and content["tier"] == r["tier"]
        ids = sorted({e["puuid"] for e in r["entries"]} - {None})
        assert got[f"raw/tft/puuids/{k}.json"] == (ids, len(ids))
    before = spark.read.parquet(path).count()
    assert publish.snapshot_publish(spark, folder, path).count() == len(got) and spark.read.parquet(path).count() == before


def test_league_documents_load_once(spark, folder):
    want = sorted(map(str, collection.bronze_player_rows(spark, folder).select("puuid", "position", "queueType", "leaguePoints").collect()))
    assert sorted(map(str, player_lake.bronze_player_load(spark, folder).select("puuid", "position", "queueType", "leaguePoints").collect())) == want


def test_league_documents_of_another_shape_are_held_back(spark):
    run = new_run_dir(spark, "player-test")
    frame = spark.createDataFrame([("a", '[{"tier": "GOLD", "tier": "IRON", "wins": 1}, {}]'), ("_b", '{"tier": "GOLD"}')], "puuid string, body string")
    for _ in range(2):
        player_lake.load_league_documents(frame, "player_test", "entries", f"{run}/bronze", f"{run}/quarantine")
        assert sorted((r.puuid, r.position, r.tier, r.wins) for r in spark.table("player_test.entries").collect()) == [("a", 0, "IRON", 1), ("a", 1, None, None)]
        assert [r.source_file for r in spark.read.parquet(f"{run}/quarantine").collect()] == ["tft/player_details/_b.json"]
