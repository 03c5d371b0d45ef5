WITH rates AS (
  SELECT day, domain, consents_given / nullif(consents_asked, 0) AS answer_rate,
    consents_given_with_consent / nullif(consents_given, 0) AS accept_rate,
    pageviews_with_consent / nullif(pageviews, 0) AS consented_view_rate
  FROM (SELECT day, domain, {{metric_columns}} FROM ({{clean_events}}) GROUP BY ALL)
),
shifted AS (
  SELECT strftime(try_strptime(day, '%Y-%m-%d') + INTERVAL 7 DAY, '%Y-%m-%d') AS week_later, *
  FROM rates WHERE strftime(try_strptime(day, '%Y-%m-%d'), '%Y-%m-%d') = day
)
SELECT rates.*, rates.accept_rate - shifted.accept_rate AS accept_rate_change
FROM rates LEFT JOIN shifted ON shifted.domain = rates.domain AND week_later = rates.day
