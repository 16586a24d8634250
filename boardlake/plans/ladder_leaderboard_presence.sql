SELECT e.puuid, l.tier, count(DISTINCT l.source_file) AS snapshots, max(e.leaguePoints) AS best_lp,
       min(l.ingestion_timestamp) AS first_seen, max(l.ingestion_timestamp) AS last_seen
FROM leaderboards l, unnest(l.entries) AS u(e)
WHERE e.puuid IS NOT NULL
GROUP BY e.puuid, l.tier
