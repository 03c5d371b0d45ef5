WITH events AS ({{clean_events}}),
standings AS (
  SELECT days.day, days.domain, user_id,
    last(user_consent ORDER BY datehour, datetime, event_id) AS at_end,
    last(user_consent ORDER BY datehour, datetime, event_id) FILTER (events.day < days.day)
      AS at_start
  FROM (SELECT DISTINCT day, domain FROM events) AS days
  LEFT JOIN events ON events.domain = days.domain AND events.day <= days.day
    AND event_type = 'consent.given' AND user_id IS NOT NULL
  GROUP BY ALL
)
SELECT day, domain, count(*) FILTER (at_end = 1) AS consenting_users,
  count(*) FILTER (at_end = 0) AS refusing_users,
  count(*) FILTER (at_end = 1 AND at_start IS DISTINCT FROM 1) AS gained,
  count(*) FILTER (at_end = 0 AND at_start = 1) AS lost
FROM standings GROUP BY ALL
