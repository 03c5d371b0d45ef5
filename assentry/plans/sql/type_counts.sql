-- Aggregates: the events of each listed type.
count(*) FILTER (event_type = 'pageview') AS pageviews,
count(*) FILTER (event_type = 'consent.asked') AS consents_asked,
count(*) FILTER (event_type = 'consent.given') AS consents_given
