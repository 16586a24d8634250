-- One row per gameId: the copy with the latest load, then greatest file.
SELECT gameId, gameCreation, game_datetime, queueId, endOfGameResult, game_length,
       ingestion_timestamp, source_file
FROM (
  SELECT info.gameId AS gameId, info.gameCreation AS gameCreation,
         info.game_datetime AS game_datetime, info.queueId AS queueId,
         info.endOfGameResult AS endOfGameResult, info.game_length AS game_length,
         ingestion_timestamp, source_file,
         row_number() OVER (PARTITION BY info.gameId
                            ORDER BY ingestion_timestamp DESC, source_file DESC) AS rn
  FROM match_details)
WHERE rn = 1
