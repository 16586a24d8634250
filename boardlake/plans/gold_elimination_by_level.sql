-- uses: silver_participants
-- Elimination times carry at most six decimals, so the sum is exact in micro-seconds.
SELECT level, count(*) AS players,
       CAST((200 * sum(CAST(round(time_eliminated * 1000000) AS HUGEINT)) + 60000000 * count(time_eliminated))
            // (120000000 * count(time_eliminated)) AS DOUBLE) / 100 AS avg_elimination_minute
FROM silver_participants GROUP BY level
