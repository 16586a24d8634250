-- One row per (gameId, puuid): latest load, greatest file, lowest position.
SELECT gameId, puuid, placement, level, gold_left, last_round, players_eliminated,
       riotIdGameName, time_eliminated, total_damage_to_players, ingestion_timestamp, source_file
FROM (
  SELECT b.info.gameId AS gameId, p.puuid, p.placement, p.level, p.gold_left, p.last_round,
         p.players_eliminated, p.riotIdGameName, p.time_eliminated, p.total_damage_to_players,
         b.ingestion_timestamp, b.source_file,
         row_number() OVER (PARTITION BY b.info.gameId, p.puuid
                            ORDER BY b.ingestion_timestamp DESC, b.source_file DESC, b.i) AS rn
  FROM (SELECT *, generate_subscripts(info.participants, 1) AS i FROM match_details) b,
       LATERAL (SELECT b.info.participants[b.i] AS p) x)
WHERE rn = 1
