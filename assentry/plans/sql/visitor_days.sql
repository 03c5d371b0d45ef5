-- Each visitor's days on each domain, with the first of them.
SELECT domain, user_id, arrived::DATE AS date, max(user_consent) AS consent,
  min(arrived::DATE) OVER (PARTITION BY domain, user_id) AS first_date
FROM ({{clean_events}}) WHERE arrived IS NOT NULL AND user_id IS NOT NULL
GROUP BY domain, user_id, arrived::DATE
