-- uses: silver_traits, silver_participants
SELECT a.name AS trait_a, b.name AS trait_b, count(*) AS boards, avg(p.placement) AS avg_placement,
       count(*) FILTER (WHERE p.placement <= 4) / count(*) AS top4_rate
FROM silver_traits a
JOIN silver_traits b ON a.gameId = b.gameId AND a.puuid = b.puuid AND a.name < b.name
JOIN silver_participants p ON a.gameId = p.gameId AND a.puuid = p.puuid
WHERE a.tier_current > 0 AND b.tier_current > 0
GROUP BY a.name, b.name
