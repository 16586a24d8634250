-- uses: silver_traits, silver_participants
SELECT trait_name, games_played, top4_count,
       CAST((20000 * top4_count + games_played) // (2 * games_played) AS DOUBLE) / 10000 AS top4_rate
FROM (
  SELECT t.name AS trait_name, count(*) AS games_played,
         count(*) FILTER (WHERE p.placement <= 4) AS top4_count
  FROM silver_traits t JOIN silver_participants p ON t.gameId = p.gameId AND t.puuid = p.puuid
  GROUP BY t.name)
