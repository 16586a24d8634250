-- One row per distinct item per character per board, over all copies of the character.
SELECT gameId, puuid, character_id, item_name, ingestion_timestamp, source_file
FROM (
  SELECT gameId, puuid, units[j].character_id AS character_id,
         units[j].itemNames[k] AS item_name, ingestion_timestamp, source_file,
         row_number() OVER (PARTITION BY gameId, puuid, units[j].character_id, units[j].itemNames[k]
                            ORDER BY ingestion_timestamp DESC, source_file DESC) AS rn
  FROM (
    SELECT *, generate_subscripts(units[j].itemNames, 1) AS k
    FROM (
      SELECT *, generate_subscripts(units, 1) AS j
      FROM (
        SELECT b.info.gameId AS gameId, b.info.participants[b.i].puuid AS puuid,
               b.info.participants[b.i].units AS units, b.ingestion_timestamp, b.source_file
        FROM (SELECT *, generate_subscripts(info.participants, 1) AS i FROM match_details) b))))
WHERE rn = 1
