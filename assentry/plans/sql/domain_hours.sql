-- Every calendar hour from each domain's first event to its last, with that hour's counts.
WITH counts AS (
  SELECT domain, arrived, count(*) AS events, {{type_counts}}, {{consented_type_counts}}
  FROM ({{clean_events}}) WHERE arrived IS NOT NULL GROUP BY ALL
),
calendar AS (
  SELECT domain, unnest(generate_series(min(arrived), max(arrived), INTERVAL 1 HOUR)) AS arrived
  FROM counts GROUP BY domain
)
SELECT domain, arrived, strftime(arrived, '%Y-%m-%d-%H') AS datehour,
  coalesce(events, 0) AS events, coalesce(pageviews, 0) AS pageviews,
  coalesce(pageviews_with_consent, 0) AS pageviews_with_consent
FROM calendar LEFT JOIN counts USING (domain, arrived)
