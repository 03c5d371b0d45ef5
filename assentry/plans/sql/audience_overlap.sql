WITH members AS (
  SELECT domain, user_id, max(user_consent) AS consent, count(*) OVER (PARTITION BY domain) AS users
  FROM ({{clean_events}}) WHERE user_id IS NOT NULL GROUP BY domain, user_id
)
SELECT a.domain AS domain_a, b.domain AS domain_b, count(*) AS shared_users, a.users AS users_a,
  b.users AS users_b, count(*) / (a.users + b.users - count(*)) AS similarity,
  count(*) FILTER (a.consent + b.consent = 2) AS consent_both,
  count(*) FILTER (a.consent + b.consent = 1) AS consent_one
FROM members AS a JOIN members AS b USING (user_id) WHERE a.domain < b.domain
GROUP BY a.domain, b.domain, a.users, b.users HAVING count(*) >= 2
