WITH by_country AS (
  SELECT *, count(DISTINCT [user_id]) OVER (PARTITION BY day, domain, country) < 5 AS small_country
  FROM ({{clean_events}})
),
by_domain AS (
  SELECT *, small_country
    AND count(DISTINCT [user_id]) OVER (PARTITION BY day, domain, small_country) < 5 AS small_pool
  FROM by_country
),
pooled AS (
  SELECT day, CASE WHEN NOT small_pool THEN domain END AS domain,
    CASE WHEN NOT small_country THEN country END AS country,
    CASE WHEN small_pool THEN 'domain' WHEN small_country THEN 'country' END AS pooled_over,
    user_id, event_type, user_consent
  FROM by_domain
)
SELECT day, domain, country, pooled_over, count(DISTINCT [user_id]) AS users, {{metric_columns}}
FROM pooled GROUP BY ALL
