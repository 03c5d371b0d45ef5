-- Each batch sees the rows up to the one before it (side -1) and up to itself (side 1).
WITH delivered AS ({{all_batches}}), complete AS (
  WITH raw_events AS (SELECT * FROM delivered) {{complete_rows}}
), states AS (
  SELECT DISTINCT batch_no AS applied, side FROM late_events, (VALUES (-1), (1)) AS sides(side)
), winners AS (
  SELECT applied, side, domain, "user".id AS user_id, type, datetime,
    try_strptime(datetime, '%Y-%m-%d %H:%M:%S') AS happened
  FROM complete JOIN states ON batch_no < applied OR batch_no = applied AND side = 1
  QUALIFY row_number() OVER (
    PARTITION BY applied, side, datehour, id ORDER BY batch_no DESC, {{copy_order}}
  ) = 1
), paused AS (
  SELECT *, date_diff('second', lag(happened) OVER (
    PARTITION BY applied, side, domain, user_id ORDER BY happened
  ), happened) AS pause
  FROM winners WHERE user_id IS NOT NULL AND strftime(happened, '%Y-%m-%d %H:%M:%S') = datetime
), numbered AS (
  SELECT *, count(*) FILTER (pause > 1800) OVER (
    PARTITION BY applied, side, domain, user_id ORDER BY happened
  ) AS visit
  FROM paused
), sessions AS (
  SELECT applied, side, domain, user_id, min(datetime) AS session_start,
    max(datetime) AS session_end, count(*) AS events, count(*) FILTER (type = 'pageview') AS pageviews
  FROM numbered GROUP BY applied, side, domain, user_id, visit
)
SELECT applied AS batch_no, CASE WHEN sum(side) = 1 THEN 'added' ELSE 'retracted' END AS change,
  domain, user_id, session_start, session_end, events, pageviews
FROM sessions GROUP BY ALL HAVING sum(side) <> 0
