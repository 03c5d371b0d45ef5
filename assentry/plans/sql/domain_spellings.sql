WITH spellings AS (
  SELECT domain, count(*) AS events,
    regexp_extract(
      translate(domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '(?s)^[\s\v]*(?:www\.)?(.*?)\.?[\s\v]*$', 1) AS site
  FROM ({{clean_events}}) GROUP BY domain
)
SELECT site, domain,
  first(domain) OVER (PARTITION BY site ORDER BY events DESC, domain) AS usual_spelling,
  events, events / sum(events) OVER (PARTITION BY site) AS share
FROM spellings QUALIFY count(*) OVER (PARTITION BY site) > 1
