WITH answers AS (
  SELECT *, unnest(['purpose', 'vendor']) AS kind,
    unnest([purposes_enabled, vendors_enabled]) AS enabled
  FROM ({{events_with_choices}})
  WHERE event_type = 'consent.given' AND user_id IS NOT NULL AND happened IS NOT NULL
),
compared AS (
  SELECT *, lag(enabled) OVER (
    PARTITION BY domain, user_id, kind ORDER BY datetime, event_id, datehour
  ) AS earlier
  FROM answers QUALIFY earlier IS NOT NULL
)
SELECT domain, user_id, datehour, event_id, datetime AS changed_at, kind, element,
  CASE WHEN list_contains(enabled, element) THEN 'granted' ELSE 'withdrawn' END AS change
FROM (SELECT *, unnest(enabled || earlier) AS element FROM compared)
WHERE list_contains(enabled, element) <> list_contains(earlier, element)
