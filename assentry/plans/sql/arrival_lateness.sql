SELECT domain, unreadable, early, on_time, late, lags[(late + 1) // 2] AS median_lag,
  lags[(95 * late + 99) // 100] AS p95_lag, lags[late] AS max_lag
FROM (
  SELECT domain, count(*) - count(lag) AS unreadable, count(*) FILTER (lag < 0) AS early,
    count(*) FILTER (lag = 0) AS on_time, count(*) FILTER (lag > 0) AS late,
    list(lag ORDER BY lag) FILTER (lag > 0) AS lags
  FROM (
    SELECT domain, date_diff('hour', date_trunc('hour', happened), arrived) AS lag
    FROM ({{clean_events}})
  )
  GROUP BY domain
)
