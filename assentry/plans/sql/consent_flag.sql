SELECT *, {{has_consent}} AS user_consent FROM raw_events
