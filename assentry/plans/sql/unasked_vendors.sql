WITH acceptances AS (SELECT * FROM ({{standing_answers}}) WHERE user_consent = 1),
vendors AS (
  SELECT DISTINCT domain, unnest(vendors_enabled || vendors_disabled) AS vendor FROM acceptances
),
compared AS (
  SELECT *, list_contains(vendors_enabled || vendors_disabled, vendor) AS named
  FROM vendors JOIN acceptances USING (domain)
)
SELECT domain, vendor, min(day) FILTER (named) AS first_day, max(day) FILTER (named) AS last_day,
  count(*) FILTER (named) AS asked_users, count(*) FILTER (NOT named) AS unasked_users
FROM compared GROUP BY ALL HAVING unasked_users > 0
