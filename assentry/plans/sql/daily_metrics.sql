SELECT day, domain, country, {{metric_columns}} FROM ({{clean_events}}) GROUP BY ALL
