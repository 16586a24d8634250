SELECT source_file, ingestion_timestamp, tier, CAST(i - 1 AS INTEGER) AS position,
       entries[i].puuid AS puuid, entries[i].leaguePoints AS leaguePoints, entries[i].wins AS wins,
       entries[i].losses AS losses, entries[i].hotStreak AS hotStreak
FROM (SELECT *, generate_subscripts(entries, 1) AS i FROM leaderboards)
