-- Raw rows with every top-level column.
SELECT * FROM raw_events
WHERE id IS NOT NULL AND datetime IS NOT NULL AND type IS NOT NULL AND domain IS NOT NULL
  AND "user" IS NOT NULL AND datehour IS NOT NULL
