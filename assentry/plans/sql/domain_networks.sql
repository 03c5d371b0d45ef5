WITH RECURSIVE linked AS (
  SELECT unnest([domain_a, domain_b]) AS source, unnest([domain_b, domain_a]) AS target
  FROM ({{audience_overlap}}) WHERE 20 * shared_users >= users_a + users_b - shared_users
),
reachable AS (
  SELECT DISTINCT domain, domain AS reached FROM ({{clean_events}})
  UNION
  SELECT domain, target FROM reachable JOIN linked ON source = reached
)
SELECT domain, min(reached) AS network, count(*) AS network_size,
  (SELECT count(*) FROM linked WHERE source = domain) AS links
FROM reachable GROUP BY domain
