SELECT * FROM raw_events AS stored
WHERE NOT EXISTS (SELECT 1 FROM erasure_requests WHERE user_id = stored."user".id)
