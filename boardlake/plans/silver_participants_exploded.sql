-- Participant elements of every bronze row, before deduplication.
SELECT b.info.gameId AS game_id,
       CAST(b.i - 1 AS INTEGER) AS position,
       b.info.participants[b.i].puuid AS puuid,
       b.info.participants[b.i].placement AS placement,
       b.info.participants[b.i].level AS level,
       b.ingestion_timestamp, b.source_file
FROM (SELECT *, generate_subscripts(info.participants, 1) AS i FROM match_details) b
