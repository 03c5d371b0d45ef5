SELECT * FROM raw_events WHERE datehour NOT IN (SELECT datehour FROM hour_reloads)
UNION ALL ({{reloaded_rows}})
