SELECT event_id, event_type, domain, datehour, user_id, country AS user_country, user_consent
FROM ({{flat_copies}})
