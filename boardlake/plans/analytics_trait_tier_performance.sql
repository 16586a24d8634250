-- uses: silver_traits, silver_participants
SELECT t.name AS trait_name, t.tier_current, count(*) AS games,
       count(*) FILTER (WHERE p.placement <= 4) AS top4_count,
       avg(p.placement) AS avg_placement,
       count(*) FILTER (WHERE p.placement <= 4) / count(*) AS top4_rate
FROM silver_traits t JOIN silver_participants p ON t.gameId = p.gameId AND t.puuid = p.puuid
GROUP BY t.name, t.tier_current
