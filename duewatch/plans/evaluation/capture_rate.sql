-- The share of the test period's defaults in the Medium and High segments.
SELECT count(*) AS total_defaults, count(*) FILTER (risk_segment <> 'Low') AS defaults_reached,
       count(*) FILTER (risk_segment = 'Low') AS defaults_missed,
       defaults_reached / nullif(total_defaults, 0) AS capture_rate
FROM $scored_outcomes
WHERE dataset = 'test' AND par30_next_month = 1
