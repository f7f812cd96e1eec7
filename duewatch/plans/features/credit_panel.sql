-- Latest accounts joined to instalments, payments and device use, with equal rows merged.
WITH instalments AS MATERIALIZED (
    SELECT a.customer_id, a.account_id, c.* EXCLUDE (customer_id, account_id)
    FROM $latest_account a
    LEFT JOIN (SELECT *, date_trunc('month', expected_date)::DATE AS month FROM credit_history) c
        ON c.customer_id = a.customer_id AND c.account_id = a.account_id AND c.month <= $as_of
)
SELECT DISTINCT
       c.customer_id, c.account_id, c.month, c.account_type, c.installment_type, c.expected_date,
       c.expected_amount::DOUBLE AS expected_amount,
       c.final_amount_paid::DOUBLE AS final_amount_paid,
       c.final_paid_date, c.amount_due::DOUBLE AS amount_due, c.days_late,
       c.total_balance::DOUBLE AS total_balance,
       p.total_payment_count, p.total_payment_amount::DOUBLE AS total_payment_amount,
       t.days_with_data, t.total_time_interval_mins,
       if(isnan(t.avg_time_interval_mins), NULL, t.avg_time_interval_mins)
           AS avg_time_interval_mins,
       if(isnan(t.avg_energy_consumption_kwh), NULL, t.avg_energy_consumption_kwh)
           AS avg_energy_consumption_kwh,
       if(isnan(t.total_energy_consumption_kwh), NULL, t.total_energy_consumption_kwh)
           AS total_energy_consumption_kwh
FROM instalments c
LEFT JOIN monthly_payments p
    ON p.customer_id = c.customer_id AND p.payment_month = c.month AND p.country = 'kenya'
LEFT JOIN device_telemetry t
    ON t.customer_id = c.customer_id AND t.device_timestamp_month = c.month AND t.country = 'kenya'
