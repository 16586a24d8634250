WITH wanted AS (
  SELECT DISTINCT id AS match_id FROM match_histories, unnest(match_ids) AS u(id) WHERE id IS NOT NULL),
held AS (
  SELECT DISTINCT metadata.match_id AS match_id FROM match_details WHERE info IS NOT NULL),
usable AS (
  SELECT match_id, min(requested_at) AS stored_at FROM match_responses
  WHERE status = 200 AND CASE WHEN json_valid(body)
                              THEN json_type(body) = 'OBJECT' AND len(json_keys(body)) > 0
                              ELSE false END
  GROUP BY match_id)
SELECT w.match_id,
       CASE WHEN h.match_id IS NOT NULL THEN 'held' WHEN u.match_id IS NOT NULL THEN 'stored' ELSE 'pending' END AS state,
       CASE WHEN h.match_id IS NULL THEN u.stored_at END AS stored_at
FROM wanted w LEFT JOIN held h ON w.match_id = h.match_id LEFT JOIN usable u ON w.match_id = u.match_id
