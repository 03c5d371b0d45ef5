WITH field_values AS (
  SELECT day, datehour, event_id,
    unnest(['datetime', 'event_type', 'domain', 'user_id', 'user_country', 'user_consent'])
      AS field,
    unnest([datetime, event_type, domain, user_id, country, user_consent::VARCHAR]) AS value
  FROM ({{flat_copies}})
)
SELECT day, field, count(*) AS repeated_events, count(*) FILTER (versions > 1) AS disagreeing_events
FROM (
  SELECT day, field, count(DISTINCT [value]) AS versions FROM field_values
  GROUP BY day, datehour, event_id, field HAVING count(*) > 1
)
GROUP BY day, field
