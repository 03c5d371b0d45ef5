-- The rows of "events", each with the number of its visit.
SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY domain, user_id ORDER BY happened)
  AS visit
FROM (
  SELECT *, date_diff('second',
    lag(happened) OVER (PARTITION BY domain, user_id ORDER BY happened), happened) AS pause
  FROM events
)
