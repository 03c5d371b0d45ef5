SELECT country,
  row_number() OVER (PARTITION BY country ORDER BY pageviews_with_consent DESC, domain)::INTEGER
    AS position,
  domain, pageviews, pageviews_with_consent,
  pageviews_with_consent / sum(pageviews_with_consent) OVER (PARTITION BY country) AS share
FROM (SELECT country, domain, {{metric_columns}} FROM ({{clean_events}}) GROUP BY ALL)
WHERE pageviews_with_consent > 0 QUALIFY position <= 10
