WITH events AS (
  SELECT event_id, happened, event_type, domain, max(user_consent) AS consent
  FROM ({{timely_copies}}) WHERE event_type IN ('consent.asked', 'consent.given') GROUP BY ALL
),
periods AS (
  SELECT *, time_bucket(INTERVAL 15 MINUTE, happened) - to_minutes(unnest([0, 15, 30, 45])) AS start
  FROM events
)
SELECT domain, strftime(start, '%Y-%m-%d %H:%M:%S') AS period_start,
  count(*) FILTER (event_type = 'consent.asked') AS consents_asked,
  count(*) FILTER (event_type = 'consent.given') AS consents_given,
  count(*) FILTER (event_type = 'consent.given' AND consent = 1) AS accepted,
  accepted / nullif(consents_given, 0) AS accept_rate
FROM periods GROUP BY domain, start
