SELECT *, events / sum(events) OVER (PARTITION BY domain) AS share
FROM (
  SELECT domain,
    CASE WHEN token IS NULL THEN 'missing'
      WHEN json_type(choices) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
      WHEN json_type(choices, '$.purposes.enabled') IS DISTINCT FROM 'ARRAY' THEN 'no_purposes'
      WHEN list_has_any(purposes_enabled, purposes_disabled)
        OR list_has_any(vendors_enabled, vendors_disabled) THEN 'contradictory'
      ELSE 'ok' END AS status,
    count(*) AS events
  FROM ({{events_with_choices}}) GROUP BY ALL
)
