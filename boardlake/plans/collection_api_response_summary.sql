WITH r AS (
  SELECT route, puuid AS key, status, retry_after FROM player_documents
  UNION ALL
  SELECT 'match_details', match_id, status, retry_after FROM match_responses)
SELECT route, status, count(*) AS requests, count(DISTINCT key) AS keys,
       CAST(sum(CASE WHEN status = 429 THEN
                  CASE WHEN regexp_full_match(coalesce(retry_after, ''), '[0-9]+')
                       THEN CAST(retry_after AS BIGINT) ELSE 1 END
                ELSE 0 END) AS BIGINT) AS wait_seconds
FROM r GROUP BY route, status
