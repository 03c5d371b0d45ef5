WITH final_rows AS ({{replace_hour_partitions}})
SELECT * FROM (WITH raw_events AS (SELECT * FROM final_rows) {{hourly_metrics}})
