SELECT user_id, count(*) AS events FROM ({{clean_events}}) WHERE user_id IS NOT NULL GROUP BY ALL
