WITH with_ask AS (
  SELECT *, min(happened) FILTER (event_type = 'consent.asked')
    OVER (PARTITION BY domain, user_id) AS asked_at
  FROM ({{timed_events}})
),
with_acceptance AS (
  SELECT *,
    min(happened)
      FILTER (event_type = 'consent.given' AND user_consent = 1 AND happened >= asked_at)
      OVER (PARTITION BY domain, user_id) AS accepted_at
  FROM with_ask
)
SELECT domain, count(DISTINCT user_id) AS visitors,
  count(DISTINCT user_id) FILTER (asked_at IS NOT NULL) AS asked,
  count(DISTINCT user_id) FILTER (event_type = 'consent.given' AND happened >= asked_at)
    AS answered,
  count(DISTINCT user_id) FILTER (accepted_at IS NOT NULL) AS accepted,
  count(DISTINCT user_id)
    FILTER (event_type = 'pageview' AND user_consent = 1 AND happened >= accepted_at)
      AS viewed_after
FROM with_acceptance GROUP BY domain
