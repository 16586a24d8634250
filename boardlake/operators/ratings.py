"""Player ratings from all games at once, whatever their order.

Every two players of a game are a meeting that the better placement wins,
with odds that follow from the difference of two strengths. The strengths
are the most likely ones, each held near zero by a unit normal prior.
They stay a table: a step joins them to the games, adds up each player's
expected wins, and moves all players at once.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from boardlake.session import release_shuffles, shared_dir

#: Steps end when no player's slope is larger. No strength is then further than this from its exact value,
#: because meetings only tie players together and the prior alone gives each slope a rise of one.
TOLERANCE = 1e-3
#: Earlier steps that the next one is mixed from, besides the last.
TRAIL = 3
POINTS = 400 / math.log(10)
AVERAGE_RATING = 1500


def rated_rows(participants: DataFrame) -> DataFrame:
    """(gameId, puuid, wins, meetings) of known players with a placement in games of two or more such players.

    A tie is half a win for both. The rows of one game are held together;
    a game has few players.
    """
    known = participants.filter("gameId is not null and puuid is not null and placement is not null")
    games = known.groupBy("gameId").agg(F.collect_list(F.struct("puuid", "placement")).alias("players"))
    rows = games.filter(F.size("players") > 1).select("gameId", "players", F.explode("players").alias("player"))
    place = F.col("player.placement")
    beaten = F.size(F.filter("players", lambda p: p["placement"] > place))
    level = F.size(F.filter("players", lambda p: p["placement"] == place)) - 1
    return rows.select("gameId", "player.puuid", (beaten + level / 2).alias("wins"), (F.size("players") - 1).alias("meetings"))


def _expected_wins(rows: DataFrame, strengths: DataFrame) -> DataFrame:
    """(id, expected): the wins that the ``strengths`` promise over all games."""
    games = rows.join(strengths.select("id", "strength"), "id").groupBy("gameId").agg(
        F.collect_list(F.struct("id", "strength")).alias("players"))
    player = games.select("players", F.explode("players").alias("player"))

    def chances(total: Column, other: Column) -> Column:
        return total + 1 / (1 + F.exp(other["strength"] - F.col("player.strength")))

    # The sum meets the player, too, at even odds.
    return player.select("player.id", (F.aggregate("players", F.lit(-0.5), chances)).alias("expected")).groupBy("id").agg(
        F.sum("expected").alias("expected"))


def _mixture(products: np.ndarray) -> np.ndarray:
    """Weights, one in sum, under which the moves with these inner products cancel best."""
    earlier, last = products[:-1, :-1], products[-1]
    between = earlier - last[:-1] - last[:-1, None] + last[-1]
    shares = np.linalg.lstsq(between, last[-1] - last[:-1], rcond=1e-12)[0]
    return np.append(shares, 1 - shares.sum())


def placement_strength_ratings(participants: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """(puuid, rating, games_rated) of every player with a rated row; the mean rating is 1500.

    A step moves each player up their slope, as far as the steepest possible
    curve allows: that always brings all nearer to the solution. The last few
    steps are then mixed so that their moves cancel (Anderson acceleration),
    which saves most of the steps. A mixture that leads away is taken back.
    """
    spark = participants.sparkSession
    shared_dir(spark)
    rows = rated_rows(participants).checkpoint()
    players = rows.groupBy("puuid").agg(
        F.sum("wins").alias("wins"), F.sum("meetings").alias("meetings"), F.count(F.lit(1)).alias("games_rated")).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    # Every step shuffles all games: numbers take a fraction of the room of the players' long names.
    rows = rows.select("gameId", "puuid").join(players.select("puuid", "id"), "puuid").select("gameId", "id").checkpoint()
    # In a game of k players no curve is steeper than k / 4.
    state = players.select(
        "id", "wins", (1 + (F.col("meetings") + F.col("games_rated")) / 4).alias("curve"),
        F.lit(0.0).alias("strength"), F.expr("cast(array() as array<struct<strength: double, move: double>>)").alias("trail"),
    ).checkpoint()
    length, least = 0, math.inf
    while True:
        slope = F.col("wins") - F.coalesce("expected", F.lit(0.0)) - F.col("strength")
        step = F.array(F.struct("strength", (F.col("slope") / F.col("curve")).alias("move")))
        state = state.join(_expected_wins(rows, state), "id", "left").withColumn("slope", slope).drop("expected").withColumn(
            "trail", F.concat("trail", step)).checkpoint()
        length += 1
        move = [F.col("trail")[i]["move"] for i in range(length)]
        steepest, mean, *sums = state.agg(
            F.max(F.abs("slope")), F.avg("strength"), *(F.sum(F.col("curve") * a * b) for a in move for b in move)).first()
        if steepest is None or steepest <= tolerance:
            break
        products = np.array(sums).reshape(length, length)
        if length == 1 or products[-1, -1] < least:
            least, weights, kept = products[-1, -1], _mixture(products), min(length, TRAIL)
        else:
            weights, kept = np.eye(length)[-2], 0
        mixed = sum(float(w) * (F.col("trail")[i]["strength"] + F.col("trail")[i]["move"]) for i, w in enumerate(weights))
        state = state.select("id", "wins", "curve", mixed.alias("strength"),
                             F.slice("trail", length - kept + 1, kept).alias("trail"))
        length = kept
    release_shuffles(spark)
    return state.join(players.select("id", "puuid", "games_rated"), "id").select("puuid", (AVERAGE_RATING + POINTS * (F.col("strength") - F.lit(mean))).alias("rating"), "games_rated")
