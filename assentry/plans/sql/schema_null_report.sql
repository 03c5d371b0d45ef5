SELECT datehour, field, count(*) AS total_rows, count(*) FILTER (is_null) AS null_rows,
  field NOT LIKE 'user.%' AS drops_row
FROM (
  SELECT datehour,
    unnest(['id', 'datetime', 'type', 'domain', 'user', 'user.id', 'user.country', 'user.token'])
      AS field,
    unnest([id IS NULL, datetime IS NULL, type IS NULL, domain IS NULL, "user" IS NULL,
      "user".id IS NULL, "user".country IS NULL, "user".token IS NULL]) AS is_null
  FROM raw_events
)
GROUP BY datehour, field
