-- The exact counts behind the daily estimates of unique visitors.
SELECT day, domain, count(*) FILTER (event_type = 'pageview') AS pageviews,
  count(DISTINCT user_id) AS users,
  count(DISTINCT user_id) FILTER (user_consent = 1) AS consenting_users,
  count(DISTINCT user_id) FILTER (event_type = 'pageview') AS viewers
FROM ({{clean_events}}) WHERE user_id IS NOT NULL GROUP BY ALL
