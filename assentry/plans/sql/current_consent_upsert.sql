WITH delivered AS ({{all_batches}})
SELECT domain, user_id, user_consent, datetime AS decided_at, event_id,
  min(datetime) OVER (PARTITION BY domain, user_id) AS first_decided_at
FROM (WITH raw_events AS (SELECT * FROM delivered) {{flat_copies}})
WHERE event_type = 'consent.given' AND user_id IS NOT NULL AND happened IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY domain, user_id ORDER BY datetime DESC, event_id DESC, user_consent
) = 1
