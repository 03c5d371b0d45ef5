SELECT month, ['domain_country', 'domain', 'country', 'all'][grouping(domain, country) + 1]
  AS level,
  domain, country, {{metric_columns}}
FROM (SELECT *, left(datehour, 7) AS month FROM ({{clean_events}}))
GROUP BY month, CUBE (domain, country)
