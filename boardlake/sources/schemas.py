"""Declared schemas of the JSON documents the jobs parse.

Declaring them avoids an inference pass over every file and keeps types
stable when a field is absent or always empty in one batch. Field names
match the API's, case-sensitively.
"""

from __future__ import annotations

TRAIT = "struct<name:string,num_units:bigint,style:bigint,tier_current:bigint,tier_total:bigint>"
UNIT = "struct<character_id:string,itemNames:array<string>,rarity:bigint,tier:bigint>"
PARTICIPANT = (
    "struct<gold_left:bigint,last_round:bigint,level:bigint,placement:bigint,players_eliminated:bigint,"
    "puuid:string,riotIdGameName:string,riotIdTagline:string,time_eliminated:double,"
    f"total_damage_to_players:bigint,traits:array<{TRAIT}>,units:array<{UNIT}>,win:boolean>"
)
INFO = (
    "struct<endOfGameResult:string,gameCreation:bigint,gameId:bigint,game_datetime:bigint,"
    f"game_length:double,game_version:string,participants:array<{PARTICIPANT}>,queueId:bigint,"
    "tft_set_number:bigint>"
)
METADATA = "struct<data_version:string,match_id:string>"
MATCH_DOCUMENT = f"struct<info:{INFO},metadata:{METADATA}>"

LEAGUE_ENTRY = (
    "struct<leagueId:string,queueType:string,tier:string,rank:string,puuid:string,"
    "leaguePoints:bigint,wins:bigint,losses:bigint,veteran:boolean,inactive:boolean,"
    "freshBlood:boolean,hotStreak:boolean>"
)
LEAGUE_ENTRIES = f"array<{LEAGUE_ENTRY}>"

MASTERY_ENTRY = (
    "struct<puuid:string,championId:bigint,championLevel:bigint,championPoints:bigint,"
    "lastPlayTime:bigint,championPointsSinceLastLevel:bigint,championPointsUntilNextLevel:bigint,"
    "tokensEarned:bigint>"
)
MASTERY_ENTRIES = f"array<{MASTERY_ENTRY}>"
