-- The rows of the vendors' feeds, with the user id in place of its pseudonym.
SELECT vendor, day, domain, user_id, count(*) AS pageviews
FROM (
  SELECT *, unnest(vendors_enabled) AS vendor FROM ({{events_with_choices}})
  WHERE event_type = 'pageview' AND user_consent = 1 AND user_id IS NOT NULL
)
GROUP BY ALL
