"""Graph jobs over the player-game bipartite graph.

Players are linked through games they share. Instead of materialising
player-player edges (quadratic in the players of a game and in a hot
player's partners) both jobs walk player -> game -> player, so every step
is a join on one key followed by a grouped minimum, which Spark combines
map-side. Iterations cut their lineage with ``DataFrame.checkpoint`` into
the session's checkpoint folder, so a lost executor recomputes one step,
not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from boardlake.session import release_shuffles, shared_dir


def player_game_edges(participants: DataFrame) -> DataFrame:
    """Distinct (gameId, puuid) pairs with both ends known."""
    return (
        participants.filter(F.col("puuid").isNotNull() & F.col("gameId").isNotNull())
        .select("gameId", "puuid").distinct()
    )


def _cut(spark: SparkSession, df: DataFrame) -> DataFrame:
    shared_dir(spark)
    return df.checkpoint(eager=True)


def component_labels(links: DataFrame) -> DataFrame:
    """Give each ``node`` of the links (``a``, ``b``) the smallest node it is connected to, as ``component``.

    Each round hangs every node's larger neighbours below its smallest
    one, then does the same among its smaller neighbours. Paths halve or
    better, so the rounds grow with the logarithm of the longest chain.
    It ends when a round changes nothing.
    """
    cut = lambda df: _cut(links.sparkSession, df)
    nodes = links.filter("a is not null and b is not null")
    edges = cut(nodes.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct())
    state = None
    while (now := edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first()) != state:
        state = now
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.first("node")).alias("least"))
        hung = both.filter(F.col("to") > F.col("node")).join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        lower = hung.groupBy("node").agg(F.min("to").alias("least"))
        moved = hung.join(lower, "node").filter(F.col("to") > F.col("least")).select(F.col("to").alias("node"), F.col("least").alias("to"))
        edges = cut(moved.unionByName(lower.withColumnRenamed("least", "to")).distinct())
    release_shuffles(links.sparkSession)
    alone = nodes.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(edges, "node", "left_anti")
    return edges.withColumnRenamed("to", "component").unionByName(alone.withColumn("component", F.col("node")))


def connected_components(spark: SparkSession, participants: DataFrame) -> DataFrame:
    """Label each player with the smallest player id of their component.

    A player is linked to the smallest player of each game they share,
    which connects the same players as all pairs of a game would.
    """
    edges = _cut(spark, player_game_edges(participants))
    first = edges.groupBy("gameId").agg(F.min("puuid").alias("b"))
    labels = component_labels(edges.join(first, "gameId").select(F.col("puuid").alias("a"), "b").distinct())
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias("puuid"), "component", "component_size")


def crawl_depth(spark: SparkSession, seeds: DataFrame, participants: DataFrame) -> DataFrame:
    """Breadth-first distance (in shared games) from the seed players.

    ``seeds`` has one column ``puuid``. Each round expands only the newest
    frontier: its games, their players, minus everyone already reached.
    """
    edges = _cut(spark, player_game_edges(participants))
    reached = _cut(spark, seeds.filter(F.col("puuid").isNotNull()).distinct().withColumn("depth", F.lit(0)))
    frontier = reached.select("puuid")
    depth = 0
    while True:
        games = edges.join(frontier, "puuid", "left_semi").select("gameId").distinct()
        candidates = edges.join(games, "gameId", "left_semi").select("puuid").distinct()
        fresh = _cut(spark, candidates.join(reached, "puuid", "left_anti"))
        if fresh.limit(1).count() == 0:
            break
        depth += 1
        reached = _cut(spark, reached.unionByName(fresh.withColumn("depth", F.lit(depth))))
        frontier = fresh
    return reached.select("puuid", F.col("depth").cast("int").alias("depth"))
