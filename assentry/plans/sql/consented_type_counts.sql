-- Aggregates: the events with consent of each listed type.
count(*) FILTER (event_type = 'pageview' AND user_consent = 1) AS pageviews_with_consent,
count(*) FILTER (event_type = 'consent.asked' AND user_consent = 1) AS consents_asked_with_consent,
count(*) FILTER (event_type = 'consent.given' AND user_consent = 1) AS consents_given_with_consent
