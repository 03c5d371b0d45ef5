{{hourly_metrics}}
