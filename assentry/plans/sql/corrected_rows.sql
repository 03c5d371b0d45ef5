-- Of each event, the least complete copy in its highest batch.
WITH delivered AS ({{all_batches}})
SELECT * FROM (WITH raw_events AS (SELECT * FROM delivered) {{complete_rows}})
QUALIFY row_number() OVER (PARTITION BY datehour, id ORDER BY batch_no DESC, {{copy_order}}) = 1
