-- uses: silver_unit_items, silver_participants
SELECT i.item_name, count(*) AS total_uses,
       CAST((200 * sum(p.placement) + count(p.placement)) // (2 * count(p.placement)) AS DOUBLE) / 100
         AS avg_placement
FROM silver_unit_items i JOIN silver_participants p ON i.gameId = p.gameId AND i.puuid = p.puuid
GROUP BY i.item_name
