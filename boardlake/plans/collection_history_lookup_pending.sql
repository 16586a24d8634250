SELECT w.puuid, w.first_listed
FROM (SELECT e.puuid, min(l.ingestion_timestamp) AS first_listed
      FROM leaderboards l, unnest(l.entries) AS u(e)
      WHERE e.puuid IS NOT NULL GROUP BY e.puuid) w
WHERE w.puuid NOT IN (
  SELECT regexp_replace(regexp_extract(source_file, '([^/]*)$', 1), '\.json$', '') FROM match_histories)
