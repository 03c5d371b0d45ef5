WITH visits AS ({{visitor_days}})
SELECT strftime(today, '%Y-%m-%d') AS day, domain, count(*) FILTER (date = today) AS users,
  count(*) FILTER (first_date = today) AS new_users, count(DISTINCT user_id) AS users_7d,
  count(DISTINCT user_id) FILTER (consent = 1) AS consenting_users_7d
FROM (SELECT DISTINCT domain, date AS today FROM visits) JOIN visits USING (domain)
WHERE date BETWEEN today - 6 AND today GROUP BY today, domain
