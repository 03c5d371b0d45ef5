-- Each domain's page views per visitor and day, in rising order.
SELECT domain, list(views ORDER BY views) AS views
FROM (
  SELECT domain, count(*) AS views FROM ({{clean_events}})
  WHERE event_type = 'pageview' AND user_id IS NOT NULL GROUP BY domain, day, user_id
)
GROUP BY domain
