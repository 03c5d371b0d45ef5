-- Events with a user id and a real time of their own.
SELECT * FROM ({{clean_events}}) WHERE user_id IS NOT NULL AND happened IS NOT NULL
