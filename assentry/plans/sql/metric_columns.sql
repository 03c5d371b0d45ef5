-- Aggregates: all the metrics.
{{type_counts}}, {{consented_type_counts}}, {{average_views}}
