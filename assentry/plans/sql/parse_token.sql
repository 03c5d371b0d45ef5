SELECT id, datehour,
  CASE WHEN json_type(choices, '$.vendors.enabled') = 'ARRAY'
    THEN json_extract_string(choices, '$.vendors.enabled[*]') END AS vendors_enabled,
  CASE WHEN json_type(choices, '$.vendors.disabled') = 'ARRAY'
    THEN json_extract_string(choices, '$.vendors.disabled[*]') END AS vendors_disabled,
  CASE WHEN json_type(choices, '$.purposes.enabled') = 'ARRAY'
    THEN json_extract_string(choices, '$.purposes.enabled[*]') END AS purposes_enabled,
  CASE WHEN json_type(choices, '$.purposes.disabled') = 'ARRAY'
    THEN json_extract_string(choices, '$.purposes.disabled[*]') END AS purposes_disabled
FROM (SELECT *, CASE WHEN json_valid("user".token) THEN "user".token END AS choices FROM raw_events)
