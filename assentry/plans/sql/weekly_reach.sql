-- The exact unique visitors per week, for each domain and for all together.
SELECT strftime(date_trunc('week', date), '%Y-%m-%d') AS week_start, domain,
  count(DISTINCT date) AS active_days, count(DISTINCT user_id) AS users
FROM ({{visitor_days}}) GROUP BY GROUPING SETS ((week_start, domain), (week_start))
