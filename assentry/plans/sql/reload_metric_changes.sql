WITH published AS (
  UNPIVOT (
    SELECT * EXCLUDE (avg_pageviews_per_user) FROM ({{hourly_metrics}})
    WHERE datehour IN (SELECT datehour FROM hour_reloads)
  ) ON COLUMNS(* EXCLUDE (datehour, domain, country)) INTO NAME metric VALUE before
),
reloaded AS (
  UNPIVOT (
    WITH raw_events AS ({{reloaded_rows}})
    SELECT * EXCLUDE (avg_pageviews_per_user) FROM ({{hourly_metrics}})
  ) ON COLUMNS(* EXCLUDE (datehour, domain, country)) INTO NAME metric VALUE after
)
SELECT datehour, domain, country, metric, coalesce(max(before), 0) AS old_value,
  coalesce(max(after), 0) AS new_value, new_value - old_value AS difference
FROM (SELECT * FROM published UNION ALL BY NAME SELECT * FROM reloaded)
GROUP BY datehour, domain, country, metric HAVING difference <> 0
