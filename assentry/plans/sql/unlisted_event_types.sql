SELECT event_type, count(*) AS events, count(DISTINCT domain) AS domains,
  min(datehour) AS first_datehour, max(datehour) AS last_datehour,
  CASE WHEN tidied IN ('pageview', 'consent.asked', 'consent.given') THEN tidied END AS resembles
FROM (
  SELECT *, translate(trim(event_type, ' '),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS tidied
  FROM ({{clean_events}})
)
WHERE event_type NOT IN ('pageview', 'consent.asked', 'consent.given')
GROUP BY event_type, tidied
