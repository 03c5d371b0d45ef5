SELECT domain, datehour, pageviews, baseline,
  CASE WHEN pageviews >= 3 * baseline + 10 THEN 'spike'
    WHEN baseline >= 3 * pageviews + 10 THEN 'drop' END AS direction
FROM (
  SELECT *, median(pageviews) OVER week::BIGINT AS baseline, count(*) OVER week AS earlier_days
  FROM ({{domain_hours}})
  WINDOW week AS (
    PARTITION BY domain, hour(arrived) ORDER BY arrived ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
  )
)
WHERE earlier_days = 7 AND direction IS NOT NULL
