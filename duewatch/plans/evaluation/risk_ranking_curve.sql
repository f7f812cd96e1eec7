-- Default rate per period and decile.
SELECT dataset, risk_decile, count(*) AS row_count, avg(par30_next_month) AS actual_default_rate
FROM $cases_in_deciles
GROUP BY dataset, risk_decile
