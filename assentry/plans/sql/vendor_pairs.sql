WITH entries AS (
  SELECT datehour, event_id, count(*) OVER () AS total, unnest(vendors_enabled) AS vendor
  FROM ({{events_with_choices}}) WHERE event_type = 'consent.given' AND len(vendors_enabled) > 0
),
counted AS (SELECT *, count(*) OVER (PARTITION BY vendor) AS answers FROM entries)
SELECT a.vendor AS vendor_a, b.vendor AS vendor_b, count(*) AS together, a.answers AS answers_a,
  b.answers AS answers_b, together * a.total / (a.answers * b.answers) AS lift
FROM counted AS a JOIN counted AS b USING (datehour, event_id) WHERE a.vendor < b.vendor
GROUP BY a.vendor, b.vendor, a.answers, b.answers, a.total HAVING 100 * together >= a.total
