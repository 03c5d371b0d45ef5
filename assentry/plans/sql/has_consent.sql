-- 1 if a raw row's token enables a purpose, else 0.
CASE WHEN json_array_length(
  CASE WHEN json_valid("user".token) THEN "user".token END, '$.purposes.enabled'
) > 0 THEN 1 ELSE 0 END
