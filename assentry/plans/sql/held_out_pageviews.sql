-- Page views in the last 72 hours, each with its domain's earlier mean for that clock hour.
WITH events AS (SELECT * FROM ({{clean_events}}) WHERE arrived IS NOT NULL),
calendar AS (
  SELECT unnest(generate_series(min(arrived), max(arrived), INTERVAL 1 HOUR)) AS arrived,
    max(arrived) - INTERVAL 71 HOUR AS first_held_out
  FROM events
),
counts AS (
  SELECT domain, arrived, count(*) AS views FROM events WHERE event_type = 'pageview' GROUP BY ALL
),
series AS (
  SELECT domain, arrived, arrived >= first_held_out AS held_out, coalesce(views, 0) AS actual
  FROM (SELECT domain, min(arrived) AS first_view FROM counts GROUP BY domain)
  JOIN calendar ON first_view < first_held_out
  LEFT JOIN counts USING (domain, arrived)
)
SELECT domain, strftime(arrived, '%Y-%m-%d-%H') AS datehour, actual,
  coalesce(avg(actual) FILTER (NOT held_out) OVER (PARTITION BY domain, hour(arrived)), 0)
    AS baseline
FROM series QUALIFY held_out
