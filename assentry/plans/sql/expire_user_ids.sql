WITH hours AS (
  SELECT DISTINCT datehour, try_strptime(datehour, '%Y-%m-%d-%H') AS arrived FROM raw_events
), cutoff AS (
  SELECT coalesce(strftime(max(arrived) - INTERVAL 13 DAY, '%Y-%m-%d'), '') AS first_day_kept
  FROM hours WHERE strftime(arrived, '%Y-%m-%d-%H') = datehour AND arrived::DATE <= current_date
), ranks AS (
  SELECT *, row_number() OVER (PARTITION BY datehour ORDER BY user_id) AS place
  FROM (SELECT DISTINCT datehour, "user".id AS user_id FROM raw_events WHERE "user".id IS NOT NULL)
  WHERE datehour < (SELECT first_day_kept FROM cutoff)
)
SELECT id, datetime, type, domain,
  CASE WHEN place IS NULL THEN "user" ELSE struct_pack(
    id := ranks.datehour || '/' || lpad(place::VARCHAR, 12, '0'),
    country := "user".country,
    token := "user".token
  ) END AS "user",
  raw_events.datehour
FROM raw_events LEFT JOIN ranks ON ranks.datehour = raw_events.datehour AND user_id = "user".id
