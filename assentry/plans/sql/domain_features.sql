-- What the peer groups of domains are formed from.
SELECT domain, avg(user_consent) AS consent_share,
  coalesce(avg(user_consent) FILTER (event_type = 'consent.given'), 0) AS accept_rate,
  avg(regexp_matches(datehour, '(18|19|20|21|22|23)$')::INTEGER) AS evening_share
FROM ({{clean_events}}) GROUP BY domain HAVING count(*) >= 20
