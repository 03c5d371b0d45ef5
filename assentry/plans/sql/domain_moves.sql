-- Page views by the domain that their visitor moved from, which is null if there was no move.
SELECT source, domain, count(*) AS views
FROM (
  SELECT domain,
    CASE WHEN date_diff('second', lag(happened) OVER in_order, happened) <= 1800
      THEN nullif(lag(domain) OVER in_order, domain) END AS source
  FROM ({{timed_events}}) WHERE event_type = 'pageview'
  WINDOW in_order AS (PARTITION BY user_id ORDER BY datetime, event_id, datehour)
)
GROUP BY ALL
