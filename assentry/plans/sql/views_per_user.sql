SELECT datehour, domain, country, user_id, count(*) AS pageviews
FROM ({{clean_events}}) WHERE event_type = 'pageview' GROUP BY ALL
