SELECT domain, min(datehour) AS first_silent, max(datehour) AS last_silent,
  count(*) AS silent_hours, count(*) FILTER (feed_events = 0) AS feed_down_hours
FROM (
  SELECT *, sum(events) OVER (PARTITION BY domain ORDER BY arrived) AS events_so_far,
    sum(events) OVER (PARTITION BY arrived) AS feed_events
  FROM ({{domain_hours}})
)
WHERE events = 0 GROUP BY domain, events_so_far HAVING silent_hours >= 6
