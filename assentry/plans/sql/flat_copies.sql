-- Complete rows, flat, with the token as valid JSON and the two times where they are real.
SELECT id AS event_id, datehour, left(datehour, 10) AS day, datetime, type AS event_type, domain,
  "user".id AS user_id, "user".country AS country, "user".token AS token,
  CASE WHEN json_valid("user".token) THEN "user".token END AS choices,
  {{has_consent}} AS user_consent,
  CASE WHEN strftime(try_strptime(datetime, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = datetime
    THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS happened,
  CASE WHEN strftime(try_strptime(datehour, '%Y-%m-%d-%H'), '%Y-%m-%d-%H') = datehour
    THEN try_strptime(datehour, '%Y-%m-%d-%H') END AS arrived
FROM ({{complete_rows}})
