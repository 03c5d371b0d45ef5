SELECT object ->> '$.id' AS id, object ->> '$.datetime' AS datetime, object ->> '$.type' AS type,
  object ->> '$.domain' AS domain,
  CASE WHEN json_type(object, '$.user') = 'OBJECT' THEN struct_pack(
    id := object ->> '$.user.id',
    country := object ->> '$.user.country',
    token := object ->> '$.user.token',
    languages := CASE WHEN json_type(later, '$.user.languages') = 'ARRAY'
      THEN later ->> '$.user.languages[*]' END
  ) END AS "user",
  later ->> '$.tag_version' AS tag_version,
  CASE WHEN json_type(later, '$.page') = 'OBJECT' THEN struct_pack(
    depth := CASE WHEN json_type(later, '$.page.depth') IN ('BIGINT', 'UBIGINT')
      THEN try_cast(later ->> '$.page.depth' AS BIGINT) END,
    framed := CASE WHEN json_type(later, '$.page.framed') = 'BOOLEAN'
      THEN (later ->> '$.page.framed') = 'true' END
  ) END AS page,
  datehour
FROM (
  SELECT *, CASE WHEN datehour >= '2024-03-01-00' THEN object END AS later FROM ({{landed_lines}})
)
WHERE in_event_file AND NOT is_blank
