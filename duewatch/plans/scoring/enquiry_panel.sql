-- Requested customers' regional panel, in which rows merge only if whole source rows agree.
SELECT DISTINCT
       c.* REPLACE (c.expected_amount::DOUBLE AS expected_amount,
                    c.final_amount_paid::DOUBLE AS final_amount_paid,
                    c.total_balance::DOUBLE AS total_balance),
       p.customer_created_date, p.total_payment_count,
       p.total_payment_amount::DOUBLE AS total_payment_amount,
       t.days_with_data, t.total_time_interval_mins,
       if(isnan(t.avg_time_interval_mins), NULL, t.avg_time_interval_mins),
       if(isnan(t.avg_energy_consumption_kwh), NULL, t.avg_energy_consumption_kwh),
       if(isnan(t.total_energy_consumption_kwh), NULL, t.total_energy_consumption_kwh)
FROM (SELECT *, date_trunc('month', expected_date)::DATE AS month FROM credit_history) c
JOIN $latest_account a ON a.customer_id = c.customer_id AND a.account_id = c.account_id
JOIN $requested_customers r ON r.customer_id = c.customer_id
LEFT JOIN monthly_payments p
    ON p.customer_id = c.customer_id AND p.payment_month = c.month AND p.country = 'kenya'
LEFT JOIN device_telemetry t
    ON t.customer_id = c.customer_id AND t.device_timestamp_month = c.month AND t.country = 'kenya'
WHERE c.country = 'kenya' AND c.month <= $as_of
