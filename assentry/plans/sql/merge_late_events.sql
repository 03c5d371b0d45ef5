SELECT id AS event_id, type AS event_type, domain, datehour, "user".id AS user_id,
  "user".country AS user_country, {{has_consent}} AS user_consent, batch_no
FROM ({{corrected_rows}})
