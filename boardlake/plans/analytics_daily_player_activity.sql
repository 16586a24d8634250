-- uses: silver_matches, silver_participants
WITH days AS (
  SELECT gameId, CAST(make_timestamptz(game_datetime * 1000) AT TIME ZONE 'UTC' AS DATE) AS day
  FROM silver_matches WHERE game_datetime IS NOT NULL AND gameId IS NOT NULL),
pd AS (
  SELECT DISTINCT d.day, p.puuid FROM silver_participants p JOIN days d ON p.gameId = d.gameId
  WHERE p.puuid IS NOT NULL),
firsts AS (SELECT puuid, min(day) AS day FROM pd GROUP BY puuid)
SELECT g.day, g.games, coalesce(pl.players, 0) AS players, coalesce(f.new_players, 0) AS new_players
FROM (SELECT day, count(DISTINCT gameId) AS games FROM days GROUP BY day) g
LEFT JOIN (SELECT day, count(*) AS players FROM pd GROUP BY day) pl ON g.day = pl.day
LEFT JOIN (SELECT day, count(*) AS new_players FROM firsts GROUP BY day) f ON g.day = f.day
