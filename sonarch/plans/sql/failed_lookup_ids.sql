-- Ids listed only by lookup requests that never succeeded.
WITH r AS (SELECT DISTINCT ON (response_id) * FROM lookup_responses),
req AS (
  SELECT request_id, coalesce(bool_or(status = 200 AND coalesce(json_valid(body), false)), false) AS ok
  FROM r GROUP BY request_id
),
ids AS (
  SELECT r.endpoint, r.request_id, r.status, r.fetched_at, r.response_id, req.ok, unnest(r.requested_ids) AS id
  FROM r JOIN req USING (request_id)
),
found AS (SELECT DISTINCT endpoint, id FROM ids WHERE ok)
SELECT endpoint, id, count(DISTINCT request_id)::BIGINT AS failed_requests,
       arg_max(status, (fetched_at, response_id))::INTEGER AS last_status
FROM ids WHERE NOT ok AND (endpoint, id) NOT IN (SELECT (endpoint, id) FROM found)
GROUP BY endpoint, id
