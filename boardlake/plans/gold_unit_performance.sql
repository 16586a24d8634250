-- uses: silver_units, silver_participants
SELECT u.character_id, count(*) AS appearances,
       CAST((200 * sum(p.placement) + count(p.placement)) // (2 * count(p.placement)) AS DOUBLE) / 100
         AS avg_placement
FROM silver_units u JOIN silver_participants p ON u.gameId = p.gameId AND u.puuid = p.puuid
GROUP BY u.character_id
