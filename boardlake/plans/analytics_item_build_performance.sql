-- uses: silver_unit_items, silver_participants
SELECT b.character_id, b.build, count(*) AS boards, avg(p.placement) AS avg_placement,
       count(*) FILTER (WHERE p.placement <= 4) / count(*) AS top4_rate
FROM (SELECT gameId, puuid, character_id,
             array_to_string(list_sort(list_distinct(list(item_name))), '+') AS build
      FROM silver_unit_items WHERE item_name IS NOT NULL
      GROUP BY gameId, puuid, character_id) b
JOIN silver_participants p ON b.gameId = p.gameId AND b.puuid = p.puuid
GROUP BY b.character_id, b.build
