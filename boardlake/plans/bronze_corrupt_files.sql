SELECT source_file, ingestion_timestamp, CAST(length(_corrupt_record) AS BIGINT) AS text_length,
       regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '^([^.]*)', 1) AS match_id
FROM match_details WHERE _corrupt_record IS NOT NULL
