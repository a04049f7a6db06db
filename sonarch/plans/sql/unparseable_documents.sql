-- Distinct landed documents whose non-null body is not valid JSON.
SELECT 'playlist_docs' AS source, snapshot_id AS row_id, fetched_at, length(body)::INTEGER AS body_chars
FROM (SELECT DISTINCT ON (snapshot_id) * FROM playlist_docs) WHERE body IS NOT NULL AND NOT json_valid(body)
UNION ALL
SELECT 'lookup_responses', response_id, fetched_at, length(body)::INTEGER
FROM (SELECT DISTINCT ON (response_id) * FROM lookup_responses) WHERE body IS NOT NULL AND NOT json_valid(body)
