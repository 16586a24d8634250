-- uses: silver_units, silver_participants
SELECT u.character_id, u.tier, count(*) AS boards, avg(p.placement) AS avg_placement,
       count(*) FILTER (WHERE p.placement <= 4) / count(*) AS top4_rate
FROM silver_units u JOIN silver_participants p ON u.gameId = p.gameId AND u.puuid = p.puuid
GROUP BY u.character_id, u.tier
