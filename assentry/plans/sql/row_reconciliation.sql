WITH hours AS (SELECT datehour, count(*) AS raw_rows FROM raw_events GROUP BY ALL),
ids AS (
  SELECT datehour, event_id, count(*) AS copies,
    count(DISTINCT [datetime, event_type, domain, user_id, country, token]) AS versions
  FROM ({{flat_copies}}) GROUP BY ALL
),
events AS (SELECT * FROM ids JOIN ({{clean_events}}) USING (datehour, event_id))
SELECT datehour, raw_rows,
  (raw_rows - coalesce(sum(copies), 0))::BIGINT AS incomplete_rows,
  coalesce(sum(copies - 1), 0)::BIGINT AS repeated_rows,
  count(*) FILTER (versions > 1) AS conflicting_ids,
  count(*) FILTER (event_type IN ('pageview', 'consent.asked', 'consent.given')) AS counted_events,
  count(event_id) - counted_events AS unlisted_events
FROM hours LEFT JOIN events USING (datehour) GROUP BY datehour, raw_rows
