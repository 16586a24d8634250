-- uses: silver_matches
SELECT queueId, count(*) AS games, avg(game_length) / 60 AS mean_minutes,
       min(game_length) / 60 AS min_minutes, max(game_length) / 60 AS max_minutes
FROM silver_matches WHERE gameId IS NOT NULL GROUP BY queueId
