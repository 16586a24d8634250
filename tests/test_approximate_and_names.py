"""Approximate statistics within their stated bounds; name versions by replay."""

import datetime
import math
from collections import defaultdict

from pyspark.sql import functions as F

from boardlake.functions.time import utc_day_of_millis
from boardlake.operators import approximate, players, silver
from boardlake.sources.tables import read_table


def _silver(spark, tables_dir):
    bronze = read_table(spark, tables_dir, "match_details")
    return (silver.silver_participants(bronze), silver.silver_matches(bronze), silver.silver_units(bronze))


def _within(estimate, exact, rel, small):
    if exact < 100:
        return abs(estimate - exact) <= small
    return abs(estimate - exact) <= rel * exact


def test_daily_players_and_unit_reach_within_bounds(spark, data_root):
    participants, matches, units = _silver(spark, f"{data_root}/sf0.01")
    got = {r.day: r.players_estimate for r in approximate.approx_daily_players(participants, matches).collect()}
    days = matches.filter("game_datetime is not null").select("gameId", utc_day_of_millis(F.col("game_datetime")).alias("day"))
    exact = {r.day: r.n for r in participants.filter("puuid is not null").join(days, "gameId").groupBy("day")
             .agg(F.countDistinct("puuid").alias("n")).collect()}
    assert set(got) >= set(exact)
    assert all(_within(got[d], exact.get(d, 0), 0.02, 2) for d in got)
    reach = {r.character_id: r.players_estimate for r in approximate.approx_unit_reach(units).collect()}
    exact_reach = {r.character_id: r.n for r in units.filter("puuid is not null").groupBy("character_id")
                   .agg(F.countDistinct("puuid").alias("n")).collect()}
    assert set(reach) == set(exact_reach)
    assert all(_within(reach[c], exact_reach[c], 0.03, 3) for c in reach)


def test_quantiles_within_rank_bounds(spark, data_root):
    participants, _, _ = _silver(spark, f"{data_root}/sf0.01")
    values = defaultdict(list)
    for r in participants.filter("time_eliminated is not null").select("level", "time_eliminated").collect():
        values[r.level].append(r.time_eliminated)
    for r in approximate.approx_elimination_quantiles(participants).collect():
        xs = sorted(values[r.level])
        n = len(xs)
        assert r.players == n and r.p50 <= r.p90
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_name_versions_match_replay(spark, sf001):
    participants, matches, _ = _silver(spark, sf001)
    got = {(r.puuid, r.name, r.valid_from.replace(tzinfo=None), r.valid_to.replace(tzinfo=None) if r.valid_to else None, r.games)
           for r in players.player_name_versions(participants, matches).collect()}
    rows = (participants.filter("puuid is not null and riotIdGameName is not null")
            .join(matches.select("gameId", "gameCreation"), "gameId").filter("gameCreation is not null").collect())
    seqs = defaultdict(list)
    for r in rows:
        seqs[r.puuid].append((r.gameCreation, r.gameId, r.riotIdGameName))
    to_ts = lambda ms: datetime.datetime.fromtimestamp(ms / 1000, datetime.timezone.utc).replace(tzinfo=None)
    want = set()
    for puuid, seq in seqs.items():
        seq.sort()
        versions = []
        for created, _, name in seq:
            if not versions or versions[-1][1] != name:
                versions.append([created, name, 0])
            versions[-1][2] += 1
        for i, (start, name, n) in enumerate(versions):
            end = to_ts(versions[i + 1][0]) if i + 1 < len(versions) else None
            want.add((puuid, name, to_ts(start), end, n))
    assert got == want


def test_merging_name_history_twice_changes_nothing(spark, sf001):
    participants, matches, _ = _silver(spark, sf001)
    versions = players.player_name_versions(participants, matches)
    empty = spark.createDataFrame([], versions.schema)
    once = players.merge_name_history(empty, versions)
    twice = players.merge_name_history(once, versions)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
