WITH delays AS (
  SELECT *, date_diff('second', max(happened) FILTER (event_type = 'consent.asked')
    OVER (PARTITION BY domain, user_id ORDER BY happened), happened) AS delay
  FROM ({{timed_events}})
)
SELECT domain, user_consent, count(*) AS answers, avg(delay) AS mean_seconds,
  list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_seconds,
  list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_seconds
FROM delays WHERE event_type = 'consent.given' AND delay <= 1800 GROUP BY domain, user_consent
