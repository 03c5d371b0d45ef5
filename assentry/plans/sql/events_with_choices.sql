-- Events with their token's four lists as sets.
SELECT *,
  list_distinct(coalesce(choices ->> '$.vendors.enabled[*]', [])) AS vendors_enabled,
  list_distinct(coalesce(choices ->> '$.vendors.disabled[*]', [])) AS vendors_disabled,
  list_distinct(coalesce(choices ->> '$.purposes.enabled[*]', [])) AS purposes_enabled,
  list_distinct(coalesce(choices ->> '$.purposes.disabled[*]', [])) AS purposes_disabled
FROM ({{clean_events}})
