WITH events AS (
  SELECT DISTINCT event_id, datetime, happened, event_type, domain, user_id
  FROM ({{timely_copies}}) WHERE user_id IS NOT NULL
)
SELECT domain, user_id, min(datetime) AS session_start, max(datetime) AS session_end,
  count(*) AS events, {{type_counts}}
FROM ({{visits}}) GROUP BY domain, user_id, visit
