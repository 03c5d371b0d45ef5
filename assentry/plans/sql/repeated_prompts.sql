WITH events AS ({{timed_events}}),
prompts AS (
  SELECT asked.day, asked.domain, asked.datehour, asked.event_id,
    last(given.user_consent ORDER BY given.datetime, given.event_id, given.datehour) AS answered
  FROM events AS asked
  LEFT JOIN events AS given ON given.domain = asked.domain AND given.user_id = asked.user_id
    AND given.event_type = 'consent.given' AND given.happened < asked.happened
  WHERE asked.event_type = 'consent.asked' GROUP BY ALL
)
SELECT day, domain, count(*) AS prompts, count(*) - count(answered) AS before_any_answer,
  count(*) FILTER (answered = 1) AS after_acceptance, count(*) FILTER (answered = 0)
    AS after_refusal
FROM prompts GROUP BY ALL
