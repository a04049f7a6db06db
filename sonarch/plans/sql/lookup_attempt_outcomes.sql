-- Attempts, final status and success per lookup request.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM lookup_responses)
SELECT request_id, max(endpoint) AS endpoint, count(DISTINCT attempt)::INTEGER AS attempts,
       arg_max(status, attempt) AS final_status,
       coalesce(bool_or(status = 200 AND coalesce(json_valid(body), false)), false) AS succeeded,
       max(len(requested_ids))::INTEGER AS n_ids, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM r GROUP BY request_id
