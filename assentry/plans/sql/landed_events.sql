{{load_raw_table}}
