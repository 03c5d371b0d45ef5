SELECT user_id, domain, count(*) AS stored_rows, min(datehour) AS first_datehour,
  max(datehour) AS last_datehour, count(*) FILTER (datehour > requested_in) AS rows_since_request
FROM raw_events
JOIN (
  SELECT user_id, strftime(min(requested_at), '%Y-%m-%d-%H') AS requested_in
  FROM erasure_requests GROUP BY user_id
) ON user_id = "user".id
GROUP BY user_id, domain
