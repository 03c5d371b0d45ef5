WITH answers AS (
  SELECT domain, user_consent, avg(user_consent) OVER (
    PARTITION BY country ORDER BY domain
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
  ) AS rate
  FROM ({{clean_events}}) WHERE event_type = 'consent.given'
)
SELECT domain, count(*) AS answers, count(rate) AS compared,
  count(rate) FILTER (user_consent = 1) AS accepted, sum(rate) AS expected,
  (accepted - expected) / nullif(sqrt(sum(rate * (1 - rate))), 0) AS z_score
FROM answers GROUP BY domain
