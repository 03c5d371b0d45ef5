SELECT day, domain, purpose, count(*) FILTER (list_contains(purposes_enabled, purpose)) AS enabled,
  count(*) - enabled AS disabled, enabled / count(*) AS opt_in_rate
FROM (
  SELECT *, unnest(list_distinct(purposes_enabled || purposes_disabled)) AS purpose
  FROM ({{events_with_choices}}) WHERE event_type = 'consent.given'
)
GROUP BY day, domain, purpose
