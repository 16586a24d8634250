"""Ordered per-player jobs and graph jobs against brute-force versions."""

from collections import defaultdict

from pyspark.sql import Window, functions as F

from boardlake.operators import graphs, players, silver
from boardlake.operators.sequences import previous_value, running_max
from boardlake.sources.tables import bronze_matches


def _silver(spark, tables_dir):
    bronze = bronze_matches(spark, tables_dir)
    return silver.silver_participants(bronze), silver.silver_matches(bronze)


def test_bucketed_scans_equal_plain_windows(spark):
    # Made-up sequence: key "a" spans three buckets, key "b" one, with ties in the order value.
    rows = [("a", 1, 1, 10, "x"), ("a", 1, 2, 5, "x"), ("a", 2, 3, 7, "y"), ("a", 3, 4, 20, "y"),
            ("a", 3, 4, None, "z"), ("b", 1, 1, 3, "q")]
    df = spark.createDataFrame(rows, "k string, bucket int, t int, v int, name string").withColumn(
        "id", F.monotonically_increasing_id())
    order = [F.col("t"), F.col("id")]
    got = running_max(df, "k", "bucket", order, F.col("v"), "m", False)
    got = previous_value(got, "k", "bucket", order, "name", "prev")
    w = Window.partitionBy("k").orderBy(*order)
    want = df.withColumn("m", F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1))).withColumn(
        "prev", F.lag("name").over(w))
    cols = ["k", "t", "id", "m", "prev"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


def test_sessions_match_a_sequential_replay(spark, sf001):
    participants, matches = _silver(spark, sf001)
    got = {(r.puuid, r.session_start, r.session_end, r.games) for r in players.player_sessions(participants, matches).collect()}
    games = (participants.filter("puuid is not null").join(matches.select("gameId", "gameCreation", "game_datetime"), "gameId")
             .filter("gameCreation is not null and game_datetime is not null").collect())
    by_player = defaultdict(list)
    for g in games:
        by_player[g.puuid].append((g.gameCreation, g.gameId, g.game_datetime))
    want = set()
    import datetime
    to_ts = lambda ms: datetime.datetime.fromtimestamp(ms / 1000, datetime.timezone.utc).replace(tzinfo=None)
    for puuid, seq in by_player.items():
        seq.sort()
        start, end, n = None, None, 0
        for created, _, finished in seq:
            if start is None or created > end + 1_800_000:
                if start is not None:
                    want.add((puuid, to_ts(start), to_ts(end), n))
                start, end, n = created, finished, 0
            end = max(end, finished)
            n += 1
        want.add((puuid, to_ts(start), to_ts(end), n))
    spark_utc = {(p, s.replace(tzinfo=None), e.replace(tzinfo=None), n) for p, s, e, n in got}
    assert spark_utc == want


def test_components_match_union_find(spark, sf001):
    participants, _ = _silver(spark, sf001)
    got = {r.puuid: (r.component, r.component_size) for r in graphs.connected_components(spark, participants).collect()}
    edges = graphs.player_game_edges(participants).collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for e in edges:
        find(e.puuid)
        if e.gameId in first:
            a, b = find(first[e.gameId]), find(e.puuid)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[e.gameId] = e.puuid
    members = defaultdict(list)
    for p in parent:
        members[find(p)].append(p)
    want = {p: (min(ms), len(ms)) for ms in members.values() for p in ms}
    assert got == want


def test_crawl_depth_matches_breadth_first_search(spark, sf001):
    participants, _ = _silver(spark, sf001)
    edges = graphs.player_game_edges(participants).collect()
    seeds_list = sorted({e.puuid for e in edges})[:3] + ["made-up-seed-without-games"]
    seeds = spark.createDataFrame([(s,) for s in seeds_list], "puuid string")
    got = {r.puuid: r.depth for r in graphs.crawl_depth(spark, seeds, participants).collect()}
    games_of, players_of = defaultdict(set), defaultdict(set)
    for e in edges:
        games_of[e.puuid].add(e.gameId)
        players_of[e.gameId].add(e.puuid)
    want = {s: 0 for s in seeds_list}
    frontier = list(seeds_list)
    while frontier:
        nxt = []
        for p in frontier:
            for g in games_of[p]:
                for q in players_of[g]:
                    if q not in want:
                        want[q] = want[p] + 1
                        nxt.append(q)
        frontier = nxt
    assert got == want
