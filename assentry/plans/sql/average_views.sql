-- Aggregate: page views per viewer, rounded half up. In a list, a null id counts as a user.
coalesce((
  (200 * count(*) FILTER (event_type = 'pageview')
    // nullif(count(DISTINCT [user_id]) FILTER (event_type = 'pageview'), 0) + 1) // 2
) / 100, 0)::DOUBLE AS avg_pageviews_per_user
