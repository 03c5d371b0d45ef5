SELECT * FROM raw_events
QUALIFY row_number() OVER (
  PARTITION BY datehour, id
  ORDER BY id IS NULL OR datetime IS NULL OR type IS NULL OR domain IS NULL OR "user" IS NULL,
    {{copy_order}}, "user" IS NULL
) = 1
