-- The least complete copy of each event.
SELECT * FROM ({{flat_copies}})
QUALIFY row_number() OVER (
  PARTITION BY datehour, event_id
  ORDER BY datetime, event_type, domain, user_id NULLS LAST, country NULLS LAST, token NULLS LAST
) = 1
