WITH answers AS (SELECT * FROM ({{clean_events}}) WHERE event_type = 'consent.given'),
splits AS (
  SELECT domain, shift_day,
    count(*) FILTER (day < shift_day) AS answers_before,
    count(*) FILTER (day >= shift_day) AS answers_after,
    avg(user_consent) FILTER (day < shift_day) AS rate_before,
    avg(user_consent) FILTER (day >= shift_day) AS rate_after,
    answers_before * answers_after / count(*) * pow(rate_after - rate_before, 2) AS score
  FROM answers JOIN (SELECT DISTINCT domain, day AS shift_day FROM answers) USING (domain)
  GROUP BY domain, shift_day
),
best AS (SELECT * FROM splits QUALIFY score >= max(score) OVER (PARTITION BY domain) - 0.000001)
SELECT * FROM best QUALIFY shift_day = min(shift_day) OVER (PARTITION BY domain)
