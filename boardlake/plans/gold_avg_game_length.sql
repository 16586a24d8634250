-- uses: silver_matches
-- Lengths carry at most six decimals, so the sum is exact in micro-seconds.
SELECT CAST(((200 * sum(CAST(round(game_length * 1000000) AS HUGEINT)) + 60000000 * count(game_length))
             // (120000000 * count(game_length))) / 100 AS DECIMAL(10,2)) AS avg_game_length
FROM silver_matches
