WITH final_rows AS ({{corrected_rows}})
SELECT * FROM (WITH raw_events AS (SELECT * FROM final_rows) {{hourly_metrics}})
