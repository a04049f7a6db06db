-- Requested ids answered with a null entry by a successful response.
WITH r AS (
  SELECT DISTINCT ON (response_id) * FROM lookup_responses WHERE status = 200 AND json_valid(body)
),
arr AS (
  SELECT endpoint, requested_ids,
         CASE endpoint WHEN 'tracks' THEN json_extract(body, '$.tracks')
                       WHEN 'artists' THEN json_extract(body, '$.artists')
                       ELSE json_extract(body, '$.audio_features') END::JSON[] AS entries
  FROM r
),
ans AS (
  SELECT endpoint, requested_ids[i] AS id, (entries[i] IS NULL OR json_type(entries[i]) = 'NULL') AS is_null
  FROM (SELECT *, unnest(generate_series(1, len(entries))) AS i FROM arr)
)
SELECT endpoint, id, sum(is_null::BIGINT)::BIGINT AS null_answers, bool_or(NOT is_null) AS ever_found
FROM ans WHERE id IS NOT NULL GROUP BY endpoint, id HAVING sum(is_null::BIGINT) > 0
