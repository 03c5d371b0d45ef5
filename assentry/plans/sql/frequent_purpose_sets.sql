WITH RECURSIVE chosen AS (
  SELECT list_sort(purposes_enabled) AS whole, count(*) AS events
  FROM ({{events_with_choices}}) WHERE event_type = 'consent.given' AND len(purposes_enabled) > 0
  GROUP BY ALL
),
subsets AS (
  SELECT whole, events, []::VARCHAR[] AS part FROM chosen
  UNION ALL
  SELECT whole, events, list_append(part, purpose)
  FROM (SELECT *, unnest(whole) AS purpose FROM subsets) WHERE len(part) = 0 OR purpose > part[-1]
)
SELECT array_to_string(part, ',') AS purposes, len(part)::INTEGER AS set_size,
  sum(events)::BIGINT AS answers,
  coalesce(sum(events) FILTER (part = whole), 0)::BIGINT AS exact_answers,
  sum(events) / (SELECT sum(events) FROM chosen) AS support
FROM subsets WHERE len(part) > 0
GROUP BY part HAVING 20 * sum(events) >= (SELECT sum(events) FROM chosen)
