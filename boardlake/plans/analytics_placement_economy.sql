-- uses: silver_participants
SELECT placement, count(*) AS players, avg(total_damage_to_players) AS avg_damage,
       avg(gold_left) AS avg_gold_left, avg(players_eliminated) AS avg_players_eliminated,
       avg(last_round) AS avg_last_round
FROM silver_participants GROUP BY placement
