SELECT object ->> '$.id' AS id, object ->> '$.datetime' AS datetime, object ->> '$.type' AS type,
  object ->> '$.domain' AS domain,
  CASE WHEN json_type(object, '$.user') = 'OBJECT' THEN struct_pack(
    id := object ->> '$.user.id',
    country := object ->> '$.user.country',
    token := object ->> '$.user.token'
  ) END AS "user",
  datehour
FROM ({{landed_lines}}) WHERE in_event_file AND NOT is_blank
