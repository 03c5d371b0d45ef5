WITH moved AS (
  SELECT event_id AS id, datetime, event_type AS type, domain,
    struct_pack(id := user_id, country, token) AS "user",
    coalesce(strftime(happened, '%Y-%m-%d-%H'), datehour) AS datehour
  FROM ({{flat_copies}})
)
SELECT * FROM (WITH raw_events AS (SELECT * FROM moved) {{hourly_metrics}})
