-- Each visitor's last answer on each domain.
SELECT * FROM ({{events_with_choices}})
WHERE event_type = 'consent.given' AND user_id IS NOT NULL AND happened IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY domain, user_id ORDER BY datetime DESC, event_id DESC, datehour DESC
) = 1
