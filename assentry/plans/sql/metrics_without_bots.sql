WITH events AS ({{clean_events}}),
bots AS (
  SELECT user_id FROM events WHERE event_type = 'pageview' AND happened IS NOT NULL
  GROUP BY user_id, date_trunc('minute', happened) HAVING count(*) >= 20
)
SELECT datehour, domain, country, {{metric_columns}}
FROM events ANTI JOIN bots USING (user_id) GROUP BY ALL
