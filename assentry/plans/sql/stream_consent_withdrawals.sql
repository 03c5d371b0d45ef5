WITH answers AS (
  SELECT domain, user_id, event_id, datetime, max(user_consent) AS consent
  FROM ({{timely_copies}}) WHERE event_type = 'consent.given' AND user_id IS NOT NULL GROUP BY ALL
)
SELECT domain, user_id, event_id, datetime AS withdrawn_at, lag(datetime) OVER in_order
  AS accepted_at
FROM answers WINDOW in_order AS (PARTITION BY domain, user_id ORDER BY datetime, event_id)
QUALIFY consent = 0 AND lag(consent) OVER in_order = 1
