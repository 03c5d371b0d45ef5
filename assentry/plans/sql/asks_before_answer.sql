WITH events AS (
  SELECT * FROM ({{timed_events}}) WHERE event_type IN ('consent.asked', 'consent.given')
),
first_answers AS (
  SELECT domain, user_id, min(happened) AS answered_at,
    first(user_consent ORDER BY datetime, event_id, datehour) AS outcome
  FROM events WHERE event_type = 'consent.given' GROUP BY ALL
),
visitors AS (
  SELECT domain, user_id, outcome,
    count(*) FILTER (event_type = 'consent.asked' AND coalesce(happened <= answered_at, true))
      AS asks
  FROM events LEFT JOIN first_answers USING (domain, user_id) GROUP BY ALL
)
SELECT domain, asks, count(*) FILTER (outcome = 1) AS accepted,
  count(*) FILTER (outcome = 0) AS refused, count(*) FILTER (outcome IS NULL) AS unanswered
FROM visitors GROUP BY ALL
