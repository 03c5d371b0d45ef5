SELECT event_id AS id, count(DISTINCT datehour) AS hours, min(datehour) AS first_datehour,
  max(datehour) AS last_datehour, count(*) AS copies,
  count(DISTINCT [datetime, event_type, domain, user_id, country, token]) AS versions
FROM ({{flat_copies}}) GROUP BY event_id HAVING hours > 1
