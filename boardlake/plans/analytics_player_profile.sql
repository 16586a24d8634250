-- uses: silver_participants, silver_matches
SELECT p.puuid, count(*) AS games, avg(p.placement) AS avg_placement,
       count(*) FILTER (WHERE p.placement <= 4) AS top4,
       count(*) FILTER (WHERE p.placement = 1) AS wins,
       make_timestamptz(min(m.game_datetime) * 1000) AS first_game,
       make_timestamptz(max(m.game_datetime) * 1000) AS last_game
FROM silver_participants p LEFT JOIN silver_matches m ON p.gameId = m.gameId
WHERE p.puuid IS NOT NULL
GROUP BY p.puuid
