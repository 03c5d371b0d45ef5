WITH copies AS (SELECT * FROM ({{timely_copies}}) WHERE user_id IS NOT NULL)
SELECT asked.domain, asked.user_id, asked.event_id AS ask_id, asked.datetime AS asked_at,
  CASE first(given.user_consent ORDER BY given.happened, given.user_consent DESC)
    WHEN 1 THEN 'accepted' WHEN 0 THEN 'refused' ELSE 'unanswered' END AS outcome,
  min(date_diff('second', asked.happened, given.happened)) AS seconds
FROM copies AS asked
LEFT JOIN copies AS given ON given.domain = asked.domain AND given.user_id = asked.user_id
  AND given.event_type = 'consent.given'
  AND given.happened BETWEEN asked.happened AND asked.happened + INTERVAL 1800 SECOND
WHERE asked.event_type = 'consent.asked' GROUP BY ALL
