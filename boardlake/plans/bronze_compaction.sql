SELECT source_file, ingestion_timestamp, gameId, loads FROM (
  SELECT source_file, ingestion_timestamp, info.gameId AS gameId,
         count(*) OVER (PARTITION BY source_file) AS loads,
         row_number() OVER (PARTITION BY source_file ORDER BY ingestion_timestamp DESC) AS rn
  FROM match_details)
WHERE rn = 1
