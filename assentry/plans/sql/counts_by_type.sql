SELECT datehour, domain, country, {{type_counts}} FROM ({{clean_events}}) GROUP BY ALL
