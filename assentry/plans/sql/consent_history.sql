WITH answers AS (
  SELECT *, user_consent IS DISTINCT FROM lag(user_consent) OVER (
    PARTITION BY domain, user_id ORDER BY datetime, event_id, datehour
  ) AS changed
  FROM ({{timed_events}}) WHERE event_type = 'consent.given'
),
numbered AS (
  SELECT *, count(*) FILTER (changed) OVER (
    PARTITION BY domain, user_id ORDER BY datetime, event_id, datehour
  )::INTEGER AS version
  FROM answers
)
SELECT domain, user_id, version, user_consent, min(datetime) AS valid_from,
  lead(min(datetime)) OVER (PARTITION BY domain, user_id ORDER BY version) AS valid_to,
  count(*) AS answers
FROM numbered GROUP BY domain, user_id, version, user_consent
