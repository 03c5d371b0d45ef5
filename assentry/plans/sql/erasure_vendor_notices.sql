WITH allowing AS (
  SELECT "user".id AS user_id, domain, datehour,
    unnest(list_distinct(
      CASE WHEN json_valid("user".token) THEN "user".token END ->> '$.vendors.enabled[*]'
    )) AS vendor
  FROM raw_events WHERE {{has_consent}} = 1
)
SELECT vendor, user_id, min(request_id) AS request_id,
  list_sort(list_distinct(list(domain))) AS domains,
  min(datehour) AS first_datehour, max(datehour) AS last_datehour
FROM allowing JOIN erasure_requests USING (user_id)
GROUP BY vendor, user_id
