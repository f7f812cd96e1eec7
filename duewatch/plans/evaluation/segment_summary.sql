-- Size and default rate of each segment in each period.
SELECT dataset, risk_segment, count(*) AS row_count, avg(par30_next_month) AS actual_default_rate
FROM $scored_outcomes
GROUP BY dataset, risk_segment
