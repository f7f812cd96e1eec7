-- Mean score and default rate per decile.
SELECT risk_decile, count(*) AS customers, avg(par30_probability) AS avg_probability,
       avg(par30_next_month) AS actual_default_rate
FROM $cases_in_deciles
GROUP BY risk_decile
