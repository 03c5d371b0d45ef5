SELECT datehour, domain, country, {{average_views}}
FROM ({{clean_events}}) WHERE event_type = 'pageview' GROUP BY ALL
