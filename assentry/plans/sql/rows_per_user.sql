-- Each user id's raw rows, repeated and incomplete ones included.
SELECT "user".id AS user_id, count(*) AS rows FROM raw_events WHERE user_id IS NOT NULL GROUP BY ALL
