SELECT info.gameId AS gameId, count(*) AS copies, min(ingestion_timestamp) AS first_loaded,
       max(ingestion_timestamp) AS last_loaded, count(DISTINCT source_file) AS files
FROM match_details WHERE info.gameId IS NOT NULL
GROUP BY info.gameId HAVING count(*) > 1
