WITH events AS ({{timed_events}})
SELECT domain, user_id, min(datetime) AS session_start, max(datetime) AS session_end,
  date_diff('second', min(happened), max(happened)) AS seconds, count(*) AS events, {{type_counts}},
  first(user_consent ORDER BY datetime, event_id, datehour) AS consent_at_start,
  last(user_consent ORDER BY datetime, event_id, datehour) AS consent_at_end
FROM ({{visits}}) GROUP BY domain, user_id, visit
