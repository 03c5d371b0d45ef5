-- The answers of the last five days, each with its domain's acceptance rate on the days before.
WITH answers AS (
  SELECT *, dense_rank() OVER (ORDER BY day DESC) <= 5 AS held_out
  FROM ({{clean_events}}) WHERE event_type = 'consent.given'
)
SELECT datehour, event_id, user_consent AS label,
  coalesce(avg(user_consent) FILTER (NOT held_out) OVER (PARTITION BY domain),
    avg(user_consent) FILTER (NOT held_out) OVER (), 0.5) AS baseline
FROM answers QUALIFY held_out
