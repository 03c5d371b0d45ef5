WITH totals AS (
  SELECT day, count(DISTINCT datehour) AS hours,
    count(DISTINCT [datehour, domain, country]) AS metric_rows, {{type_counts}}
  FROM ({{clean_events}}) GROUP BY ALL
),
days AS (SELECT left(datehour, 10) AS day, count(*) AS raw_rows FROM raw_events GROUP BY ALL)
SELECT day, coalesce(COLUMNS(* EXCLUDE (day)), 0)
FROM (SELECT * FROM days LEFT JOIN totals USING (day))
