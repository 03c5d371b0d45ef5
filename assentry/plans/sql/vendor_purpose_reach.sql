WITH by_vendor AS (
  SELECT user_id, domain, purposes_enabled, unnest(vendors_enabled) AS vendor
  FROM ({{events_with_choices}}) WHERE event_type = 'pageview'
)
SELECT vendor, purpose, count(*) AS pageviews, count(DISTINCT user_id) AS users,
  count(DISTINCT domain) AS domains
FROM (SELECT user_id, domain, vendor, unnest(purposes_enabled) AS purpose FROM by_vendor)
GROUP BY ALL
