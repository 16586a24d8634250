"""Incremental collection bookkeeping over stored API responses.

Every lookup is keyed: a table of wanted keys, a table of responses and
the rule that the first usable response for a key is stored once and
never replaced. Pending keys (no usable response yet) are the input of
the next request batch. All of it is anti/left joins and grouped picks;
the driver never loops over keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from boardlake.functions.text import file_key, is_json_array, is_json_object, is_non_empty_json, whole_seconds_or_one
from boardlake.operators.dedupe import keep_first
from boardlake.sources import schemas

MASTERY = "champion_mastery"
CHALLENGES = "challenges"
TFT_LEAGUE = "tft_league"
MATCH_DETAILS = "match_details"
MATCH_HISTORY = "match_history"

# What comes before and behind the key in the paths of the keyed lookups, by route, and which base URL each uses.
ROUTE_PATHS = {
    MASTERY: ("platform", "/lol/champion-mastery/v4/champion-masteries/by-puuid/", ""),
    CHALLENGES: ("platform", "/lol/challenges/v1/player-data/", ""),
    TFT_LEAGUE: ("platform", "/tft/league/v1/by-puuid/", ""),
    MATCH_DETAILS: ("regional", "/tft/match/v1/matches/", ""),
    MATCH_HISTORY: ("regional", "/tft/match/v1/matches/by-puuid/", "/ids"),
}

# Folders of the published raw documents, by route.
RAW_FOLDERS = {
    MASTERY: "lol/champion_mastery",
    CHALLENGES: "lol/progressed_challenges",
    TFT_LEAGUE: "tft/player_details",
    MATCH_DETAILS: "tft/match_details",
    MATCH_HISTORY: "tft/match_history",
}


def first_usable(responses: DataFrame, key: str, usable: Column) -> DataFrame:
    """The earliest usable response per key (ties: the smallest body)."""
    good = responses.filter((F.col("status") == 200) & usable)
    return keep_first(good, [key], [F.col("requested_at").asc(), F.col("body").asc()])


def route_documents(player_documents: DataFrame, route: str) -> DataFrame:
    """The stored document of every key with a usable response on ``route``."""
    rows = player_documents.filter(F.col("route") == route)
    return first_usable(rows, "puuid", is_non_empty_json(F.col("body"))).select("puuid", "body", "requested_at")


def ladder_player_ids(ladder_entries: DataFrame) -> DataFrame:
    """Distinct non-null players over every ladder snapshot."""
    return ladder_entries.filter(F.col("puuid").isNotNull()).select("puuid").distinct()


def leaderboard_player_ids(leaderboards: DataFrame) -> DataFrame:
    """Distinct non-null players listed in any leaderboard snapshot."""
    return (
        leaderboards.select(F.explode("entries.puuid").alias("puuid"))
        .filter(F.col("puuid").isNotNull()).distinct()
    )


def stored_documents(wanted: DataFrame, player_documents: DataFrame, route: str) -> DataFrame:
    """Wanted keys that have a stored document: (puuid, body, requested_at)."""
    return route_documents(player_documents, route).join(wanted, "puuid", "left_semi")


def pending_keys(wanted: DataFrame, held: DataFrame, key: str) -> DataFrame:
    """Wanted keys with no stored document."""
    return wanted.join(held.select(key), key, "left_anti")


def tft_leaderboard_collection(leaderboards: DataFrame, player_documents: DataFrame) -> DataFrame:
    wanted = leaderboard_player_ids(leaderboards)
    docs = route_documents(player_documents, TFT_LEAGUE)
    return wanted.join(docs, "puuid", "left").select(
        "puuid", F.col("body").isNotNull().alias("stored"), "body", "requested_at"
    )


def held_match_ids(bronze: DataFrame) -> DataFrame:
    """Match ids of loaded documents (rows that parsed)."""
    return (
        bronze.filter(F.col("info").isNotNull())
        .select(F.col("metadata.match_id").alias("match_id"))
        .filter(F.col("match_id").isNotNull()).distinct()
    )


def listed_match_ids(histories: DataFrame) -> DataFrame:
    return histories.select(F.explode("match_ids").alias("match_id")).filter(
        F.col("match_id").isNotNull()
    ).distinct()


def usable_match_responses(match_responses: DataFrame) -> DataFrame:
    """The earliest response per match id whose body is a non-empty JSON object."""
    return first_usable(match_responses, "match_id", is_json_object(F.col("body")))


def tft_match_collection(histories: DataFrame, match_responses: DataFrame, bronze: DataFrame) -> DataFrame:
    """State of every listed match id: held (loaded), stored (fetched) or pending."""
    wanted = listed_match_ids(histories)
    held = held_match_ids(bronze).withColumn("__held", F.lit(True))
    stored = usable_match_responses(match_responses).select("match_id", F.col("requested_at").alias("__at"))
    joined = wanted.join(held, "match_id", "left").join(stored, "match_id", "left")
    state = (
        F.when(F.col("__held").isNotNull(), "held")
        .when(F.col("__at").isNotNull(), "stored")
        .otherwise("pending")
    )
    return joined.select(
        "match_id", state.alias("state"), F.when(state == "stored", F.col("__at")).alias("stored_at")
    )


def request_table(pending: dict[str, DataFrame], base_url: str | None, regional_url: str | None) -> DataFrame:
    """One request URL per pending (route, key).

    ``pending`` maps a route to a one-column DataFrame of keys named
    ``key``. Keys go into the URL unchanged; null keys give no row.
    """
    if not base_url or not regional_url:
        raise ValueError("both the platform base URL and the regional base URL are required")
    bases = {"platform": base_url.rstrip("/"), "regional": regional_url.rstrip("/")}
    frames = []
    for route, keys in pending.items():
        which, path, ending = ROUTE_PATHS[route]
        frames.append(
            keys.filter(F.col("key").isNotNull()).distinct().select(
                F.lit(route).alias("route"), "key",
                F.concat(F.lit(bases[which] + path), F.col("key"), F.lit(ending)).alias("url"),
            )
        )
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def api_response_summary(player_documents: DataFrame, match_responses: DataFrame) -> DataFrame:
    requests = player_documents.select(
        "route", F.col("puuid").alias("key"), "status", "retry_after"
    ).unionByName(
        match_responses.select(
            F.lit(MATCH_DETAILS).alias("route"), F.col("match_id").alias("key"), "status", "retry_after"
        )
    )
    wait = F.when(F.col("status") == 429, whole_seconds_or_one(F.col("retry_after"))).otherwise(F.lit(0))
    return requests.groupBy("route", "status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("key").alias("keys"),
        F.sum(wait).cast("bigint").alias("wait_seconds"),
    )


def history_coverage(histories: DataFrame, collection: DataFrame) -> DataFrame:
    """Per stored history: listed ids by collection state."""
    owners = histories.select(file_key(F.col("source_file")).alias("puuid"), "source_file", "fetched_at")
    listed = (
        histories.select("source_file", F.explode("match_ids").alias("match_id"))
        .filter(F.col("match_id").isNotNull()).distinct()
        .join(collection.select("match_id", "state"), "match_id", "left")
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("listed"),
            F.count(F.when(F.col("state") == "held", 1)).alias("held"),
            F.count(F.when(F.col("state") == "stored", 1)).alias("stored"),
            F.count(F.when(F.col("state") == "pending", 1)).alias("pending"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return owners.join(listed, "source_file", "left").select(
        "puuid", "fetched_at",
        *[F.coalesce(c, zero).alias(c) for c in ("listed", "held", "stored", "pending")],
    )


def history_lookup_pending(leaderboards: DataFrame, histories: DataFrame) -> DataFrame:
    wanted = (
        leaderboards.select("ingestion_timestamp", F.explode("entries.puuid").alias("puuid"))
        .filter(F.col("puuid").isNotNull())
        .groupBy("puuid").agg(F.min("ingestion_timestamp").alias("first_listed"))
    )
    held = histories.select(file_key(F.col("source_file")).alias("puuid"))
    return wanted.join(held, "puuid", "left_anti")


def champion_mastery_rows(mastery_documents: DataFrame) -> DataFrame:
    """One row per element of each stored mastery document (a JSON array)."""
    arrays = mastery_documents.filter(is_json_array(F.col("body")))
    return arrays.select(
        "puuid", F.posexplode(F.from_json("body", schemas.MASTERY_ENTRIES)).alias("position", "e")
    ).select(
        "puuid", "position",
        F.col("e.championId").alias("championId"),
        F.col("e.championLevel").alias("championLevel"),
        F.col("e.championPoints").alias("championPoints"),
        F.timestamp_millis(F.col("e.lastPlayTime")).alias("last_play_time"),
    )


def league_entry_rows(league_documents: DataFrame) -> DataFrame:
    """One row per league entry of each stored player-league document."""
    arrays = league_documents.filter(is_json_array(F.col("body")))
    return arrays.select(
        "puuid", F.posexplode(F.from_json("body", schemas.LEAGUE_ENTRIES)).alias("position", "e")
    ).select(
        "puuid", F.col("position").cast("bigint").alias("position"),
        *[F.col(f"e.{f}").alias(f) for f in ("queueType", "tier", "rank", "leaguePoints", "wins", "losses")],
    )


def new_match_documents(match_responses: DataFrame, bronze: DataFrame) -> DataFrame:
    """Earliest usable response of every match id not yet loaded, parsed."""
    held = held_match_ids(bronze)
    fresh = usable_match_responses(match_responses).join(held, "match_id", "left_anti")
    return fresh.select(
        "match_id", "requested_at", "body", F.from_json("body", schemas.MATCH_DOCUMENT).alias("doc")
    )


def _size0(column: Column) -> Column:
    return F.when(column.isNull(), F.lit(0)).otherwise(F.size(column))


def match_load_summary(documents: DataFrame) -> DataFrame:
    participants = F.col("doc.info.participants")
    units = F.aggregate(
        F.transform(F.coalesce(participants, F.array().cast(f"array<{schemas.PARTICIPANT}>")),
                    lambda p: _size0(p["units"])),
        F.lit(0), lambda acc, x: acc + x,
    )
    return documents.select(
        "match_id",
        F.col("doc.info.gameId").alias("game_id"),
        F.col("doc.info.game_datetime").alias("game_datetime"),
        _size0(participants).cast("bigint").alias("participants"),
        units.cast("bigint").alias("units"),
    )


def raw_documents(named: dict[str, DataFrame]) -> DataFrame:
    """Documents as (name, content): ``raw/<folder>/<key>.json`` by route.

    ``named`` maps a route to a DataFrame of (key, body).
    """
    frames = [
        docs.select(
            F.concat(F.lit(f"raw/{RAW_FOLDERS[route]}/"), F.col("key"), F.lit(".json")).alias("name"),
            F.col("body").alias("content"),
        )
        for route, docs in named.items()
    ]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result
