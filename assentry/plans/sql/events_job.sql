WITH raw_events AS ({{load_raw_table}})
{{hourly_metrics}}
