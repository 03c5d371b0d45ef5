SELECT domain, datehour, pageviews, pageviews_with_consent,
  sum(pageviews) OVER last_day::BIGINT AS pageviews_24h,
  sum(pageviews_with_consent) OVER last_day / nullif(pageviews_24h, 0) AS consent_share_24h
FROM ({{domain_hours}})
WINDOW last_day AS (PARTITION BY domain ORDER BY arrived ROWS 23 PRECEDING)
