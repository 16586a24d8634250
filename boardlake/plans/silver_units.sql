-- One row per distinct character per board.
SELECT gameId, puuid, character_id, tier, rarity, ingestion_timestamp, source_file
FROM (
  SELECT gameId, puuid, u.character_id AS character_id, u.tier AS tier, u.rarity AS rarity,
         ingestion_timestamp, source_file,
         row_number() OVER (PARTITION BY gameId, puuid, u.character_id
                            ORDER BY ingestion_timestamp DESC, source_file DESC, i, j) AS rn
  FROM (
    SELECT gameId, puuid, i, units, ingestion_timestamp, source_file,
           generate_subscripts(units, 1) AS j
    FROM (
      SELECT b.info.gameId AS gameId, b.info.participants[b.i].puuid AS puuid,
             b.info.participants[b.i].units AS units, b.i, b.ingestion_timestamp, b.source_file
      FROM (SELECT *, generate_subscripts(info.participants, 1) AS i FROM match_details) b)),
  LATERAL (SELECT units[j] AS u) x)
WHERE rn = 1
