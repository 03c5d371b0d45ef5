WITH standing AS ({{standing_answers}})
SELECT vendor, country, count(*) FILTER (list_contains(vendors_enabled, vendor)) AS enabled,
  count(*) - enabled AS disabled, count(DISTINCT domain) AS domains,
  enabled / count(*) AS opt_in_rate
FROM (SELECT *, unnest(list_distinct(vendors_enabled || vendors_disabled)) AS vendor FROM standing)
GROUP BY vendor, country
