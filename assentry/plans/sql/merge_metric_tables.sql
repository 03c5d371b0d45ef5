SELECT datehour, domain, country, coalesce(COLUMNS(* EXCLUDE (datehour, domain, country)), 0)
FROM (
  SELECT * FROM ({{counts_by_type}})
  FULL JOIN ({{counts_by_type_consented}}) USING (datehour, domain, country)
  FULL JOIN ({{avg_views_per_user}}) USING (datehour, domain, country)
)
