WITH visits AS ({{visitor_days}}),
members AS (
  SELECT domain, user_id, consent AS first_day_consent,
    count(*) OVER (PARTITION BY domain, date, consent) AS cohort_users
  FROM visits WHERE date = first_date
)
SELECT domain, strftime(first_date, '%Y-%m-%d') AS cohort_day, first_day_consent,
  (date - first_date)::INTEGER AS days_since, count(*) AS active_users, cohort_users,
  count(*) / cohort_users AS retention
FROM visits JOIN members USING (domain, user_id)
GROUP BY domain, first_date, first_day_consent, date, cohort_users
