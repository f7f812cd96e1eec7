-- The study panel's trailing features, divided by tenure.
-- set panel = $research_panel
-- set undefined_ratio = NULL
WITH unscaled AS (
    SELECT *,
           count(month) OVER (PARTITION BY customer_id) AS months_active,
           greatest(count(month) OVER (PARTITION BY customer_id), 1) AS tenure,
           if(count(mean_energy) OVER w3 = 3, avg(mean_energy) OVER w3, NULL) AS energy,
           if(count(inactive_days) OVER w3 = 3, avg(inactive_days) OVER w3, NULL) AS idle
    FROM $trailing_features
    WINDOW w3 AS (PARTITION BY customer_id ORDER BY row_no ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
)
SELECT customer_id, row_no, account_id, month, months_active,
       payment_ratio_1m, avg_payment_ratio_3m,
       u.avg_payment_ratio_6m / tenure / tenure AS avg_payment_ratio_6m,
       missed_payments_3m / tenure AS missed_payments_3m,
       missed_payments_6m / tenure AS missed_payments_6m,
       partial_payments_3m / tenure AS partial_payments_3m,
       avg_gap_3m / tenure AS avg_gap_3m,
       avg_balance_3m / tenure AS avg_balance_3m,
       payment_count_3m / tenure AS payment_count_3m,
       payment_amount_3m / tenure AS payment_amount_3m,
       days_late_last_month,
       max_days_late_3m / tenure AS max_days_late_3m,
       max_days_late_6m / tenure AS max_days_late_6m,
       energy / tenure AS avg_energy_3m,
       idle / tenure AS inactive_days_3m,
       avg_payment_ratio_3m - u.avg_payment_ratio_6m / tenure / tenure AS payment_ratio_trend,
       par30_next_month
FROM unscaled u
