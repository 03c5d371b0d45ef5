-- Each reloaded hour as its last load delivered it.
SELECT * EXCLUDE (load_no) FROM hour_reloads
QUALIFY load_no = max(load_no) OVER (PARTITION BY datehour)
