-- The original rows as batch 0, and the late ones.
SELECT 0 AS batch_no, * FROM raw_events UNION ALL BY NAME SELECT * FROM late_events
