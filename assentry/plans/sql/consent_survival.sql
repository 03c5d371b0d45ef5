WITH events AS ({{clean_events}}),
standings AS (
  SELECT domain, user_id, arrived::DATE AS date,
    last(user_consent ORDER BY datehour, datetime, event_id) AS consent
  FROM events WHERE event_type = 'consent.given' AND user_id IS NOT NULL AND arrived IS NOT NULL
  GROUP BY ALL
),
starts AS (
  SELECT * FROM standings
  QUALIFY consent = 1 AND lag(consent, 1, 0) OVER (PARTITION BY domain, user_id ORDER BY date) = 0
),
consents AS (
  SELECT domain,
    (
      SELECT min(later.date) FROM standings AS later
      WHERE later.domain = starts.domain AND later.user_id = starts.user_id
        AND later.date > starts.date AND later.consent = 0
    ) - date AS withdrawn_after,
    (SELECT max(arrived)::DATE FROM events WHERE events.domain = starts.domain) - date AS watched
  FROM starts
),
ages AS (
  SELECT domain, days::INTEGER AS days, count(*) AS at_risk,
    count(*) FILTER (withdrawn_after = days) AS withdrawn,
    count(*) FILTER (withdrawn_after IS NULL AND watched = days) AS still_standing
  FROM (SELECT *, unnest(range(coalesce(withdrawn_after, watched) + 1)) AS days FROM consents)
  GROUP BY ALL
)
SELECT *, product(1 - withdrawn / at_risk) OVER (PARTITION BY domain ORDER BY days) AS survival
FROM ages WHERE withdrawn + still_standing > 0
