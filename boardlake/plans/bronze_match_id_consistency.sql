SELECT gameId, match_id,
       coalesce(ends_with(match_id, '_' || CAST(gameId AS VARCHAR))
                AND length(match_id) > length('_' || CAST(gameId AS VARCHAR)), false) AS id_ok,
       coalesce(bool_and(coalesce(regexp_replace(regexp_extract(source_file, '([^/]*)$', 1), '\.json$', '') = match_id, false)), false) AS file_ok
FROM (SELECT info.gameId AS gameId, metadata.match_id AS match_id, source_file FROM match_details WHERE info IS NOT NULL)
GROUP BY gameId, match_id
