WITH events AS ({{timed_events}}),
views AS (
  SELECT seen.day, seen.domain, seen.datehour, seen.event_id, seen.user_consent AS claimed,
    last(given.user_consent ORDER BY given.datetime, given.event_id, given.datehour) AS answered
  FROM events AS seen
  LEFT JOIN events AS given ON given.domain = seen.domain AND given.user_id = seen.user_id
    AND given.event_type = 'consent.given' AND given.happened <= seen.happened
  WHERE seen.event_type = 'pageview' GROUP BY ALL
)
SELECT day, domain, count(*) AS pageviews,
  count(*) FILTER (claimed = 1 AND answered = 1) AS backed,
  count(*) FILTER (claimed = 1 AND answered = 0) AS contradicted,
  count(*) FILTER (claimed = 1 AND answered IS NULL) AS unproven,
  count(*) FILTER (claimed = 0 AND answered = 1) AS forgone,
  count(*) FILTER (claimed = 0 AND answered IS DISTINCT FROM 1) AS no_consent
FROM views GROUP BY ALL
