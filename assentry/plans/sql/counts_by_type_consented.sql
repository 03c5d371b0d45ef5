SELECT datehour, domain, country, {{consented_type_counts}}
FROM ({{clean_events}}) WHERE user_consent = 1 GROUP BY ALL
