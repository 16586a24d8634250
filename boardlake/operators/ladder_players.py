"""What the ladder and the collected documents say about each player."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from boardlake.functions.text import is_json_object
from boardlake.operators.ladder import SOLO_QUEUE

#: Tiers and the divisions within a tier, best first.
TIERS = ("CHALLENGER", "GRANDMASTER", "MASTER", "DIAMOND", "EMERALD", "PLATINUM", "GOLD", "SILVER", "BRONZE", "IRON")
DIVISIONS = ("I", "II", "III", "IV")

CHALLENGE_DOCUMENT = "totalPoints struct<current bigint>, challenges array<struct<challengeId bigint, value double>>"


def latest_standings(entries: DataFrame, by: list[str], counted: Column | None = None) -> DataFrame:
    """Per group of ``by``: ``tier``, ``division`` and ``league_points`` of its latest entry among those ``counted``.

    Within a snapshot the first page and position win. Groups without such
    an entry stay, with nulls.
    """
    order = F.struct((-F.unix_micros("snapshot_ts")).alias("age"), "page", "position", "tier", "division")
    standing = F.struct(F.col("entry_tier").alias("tier"), F.col("rank").alias("division"), F.col("leaguePoints").alias("league_points"))
    latest = F.min_by(standing, order if counted is None else F.when(counted, order))
    return entries.filter(F.col("puuid").isNotNull()).groupBy(*by).agg(latest.alias("latest")).select(*by, "latest.*")


def mastery_totals(mastery_rows: DataFrame) -> DataFrame:
    """Per player: champions with mastery, all their points, and the champion with most points."""
    known = F.col("championId").isNotNull() & F.col("championPoints").isNotNull()
    return mastery_rows.groupBy("puuid").agg(
        F.countDistinct("championId").alias("champions"), F.sum("championPoints").alias("mastery_points"),
        F.min_by("championId", F.when(known, F.struct(-F.col("championPoints"), F.col("championId")))).alias("top_champion"))


def parsed_challenges(documents: DataFrame) -> DataFrame:
    """Challenge documents (``puuid``, ``body``) as ``puuid`` and ``document``, which is null if the body is no object."""
    return documents.select("puuid", F.when(is_json_object(F.col("body")), F.from_json("body", CHALLENGE_DOCUMENT)).alias("document"))


def player_overview(entries: DataFrame, mastery_rows: DataFrame, challenge_documents: DataFrame) -> DataFrame:
    """One row per ladder player: solo-queue standing, champion mastery and challenge points; null where nothing is known."""
    points = parsed_challenges(challenge_documents).select("puuid", F.col("document.totalPoints.current").alias("challenge_points"))
    standings = latest_standings(entries, ["puuid"], F.col("queue") == SOLO_QUEUE)
    return standings.join(mastery_totals(mastery_rows), "puuid", "left").join(points, "puuid", "left")


def overall_ranks(entries: DataFrame) -> DataFrame:
    """Place of every player in each queue, across tiers and divisions; equal standings share a place.

    Players are counted by standing first, so the running total covers the
    distinct standings of a queue and never its players.
    """
    def place_in(column: str, names: tuple[str, ...]) -> Column:
        found = F.array_position(F.array(*map(F.lit, names)), F.col(column))
        return F.when(found > 0, found).otherwise(len(names) + 1)

    standing = ["queue", "tier_place", "division_place", "league_points"]
    players = latest_standings(entries, ["queue", "puuid"]).withColumn("tier_place", place_in("tier", TIERS)).withColumn(
        "division_place", place_in("division", DIVISIONS))
    queue = Window.partitionBy("queue")
    better = queue.orderBy("tier_place", "division_place", F.desc("league_points")).rowsBetween(Window.unboundedPreceding, -1)
    counts = players.groupBy(*standing).agg(F.count(F.lit(1)).alias("n"))
    places = counts.select(*standing, (F.coalesce(F.sum("n").over(better), F.lit(0)) + 1).alias("place"), F.sum("n").over(queue).alias("players"))
    return players.join(places, standing).select(
        "queue", "puuid", "tier", "division", "league_points", "place", (F.col("place") / F.col("players")).alias("top_share"))


def challenge_benchmarks(entries: DataFrame, challenge_documents: DataFrame) -> DataFrame:
    """Per challenge and solo-queue tier: players with progress, their share of the tier, and the exact median value.

    The median is found among counts of equal values, so a popular
    challenge brings one row per distinct value to a task, not one per
    player. Players without a solo-queue standing form the null tier.
    """
    group = ["challengeId", "tier"]
    tiers = latest_standings(entries, ["puuid"], F.col("queue") == SOLO_QUEUE).select("puuid", "tier")
    documents = parsed_challenges(challenge_documents).join(tiers, "puuid", "left")
    progress = documents.select("puuid", "tier", F.explode("document.challenges").alias("c")).filter("c.challengeId is not null").groupBy(
        "puuid", "tier", F.col("c.challengeId").alias("challengeId")).agg(F.max("c.value").alias("value"))
    values = progress.groupBy(*group, "value").agg(F.count(F.lit(1)).alias("n"))
    known = F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)
    whole = Window.partitionBy(*group)
    ranked = values.select(*group, "value", "n", F.sum(known).over(whole.orderBy(F.asc_nulls_first("value")).rowsBetween(Window.unboundedPreceding, 0)).alias("up_to"),
                           F.sum(known).over(whole).alias("known"))
    # The middle one, or the middle two: the first values with so many at or below them.
    middle = [F.min(F.when(F.col("up_to") * 2 >= F.col("known") + more, F.col("value"))) for more in (0, 1)]
    medians = ranked.groupBy(*group).agg(F.sum("n").alias("players"), ((middle[0] + F.coalesce(middle[1], middle[0])) / 2).alias("median_value"))
    sizes = documents.groupBy(F.col("tier").alias("of_tier")).agg(F.count(F.lit(1)).alias("size"))
    return medians.join(sizes, F.col("tier").eqNullSafe(F.col("of_tier"))).select(
        *group, "players", (F.col("players") / F.col("size")).alias("share"), "median_value")
