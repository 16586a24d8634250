-- uses: silver_traits, silver_participants
SELECT trait_name, games_played, wins,
       CAST((20000 * wins + games_played) // (2 * games_played) AS DOUBLE) / 10000 AS win_rate
FROM (
  SELECT t.name AS trait_name, count(*) AS games_played,
         count(*) FILTER (WHERE p.placement = 1) AS wins
  FROM silver_traits t JOIN silver_participants p ON t.gameId = p.gameId AND t.puuid = p.puuid
  GROUP BY t.name)
