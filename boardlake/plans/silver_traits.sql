-- One row per listed trait per board, active or not.
SELECT gameId, puuid, name, num_units, style, tier_current, tier_total, ingestion_timestamp, source_file
FROM (
  SELECT gameId, puuid, t.name AS name, t.num_units AS num_units, t.style AS style,
         t.tier_current AS tier_current, t.tier_total AS tier_total,
         ingestion_timestamp, source_file,
         row_number() OVER (PARTITION BY gameId, puuid, t.name
                            ORDER BY ingestion_timestamp DESC, source_file DESC, i, j) AS rn
  FROM (
    SELECT gameId, puuid, i, traits, ingestion_timestamp, source_file,
           generate_subscripts(traits, 1) AS j
    FROM (
      SELECT b.info.gameId AS gameId, b.info.participants[b.i].puuid AS puuid,
             b.info.participants[b.i].traits AS traits, b.i, b.ingestion_timestamp, b.source_file
      FROM (SELECT *, generate_subscripts(info.participants, 1) AS i FROM match_details) b)),
  LATERAL (SELECT traits[j] AS t) x)
WHERE rn = 1
