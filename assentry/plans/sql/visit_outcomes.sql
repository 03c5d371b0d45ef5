SELECT domain,
  CASE
    WHEN consents_given > 0 AND consent_at_end = 1 THEN 'accepted'
    WHEN consents_given > 0 THEN 'refused'
    WHEN consents_asked > 0 THEN 'unanswered'
    ELSE 'not_asked'
  END AS outcome,
  count(*) AS visits, count(*) FILTER (pageviews <= 1) / count(*) AS bounce_rate,
  avg(pageviews) AS mean_pageviews, avg(seconds) AS mean_seconds
FROM ({{user_sessions}}) GROUP BY ALL
