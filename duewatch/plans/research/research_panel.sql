-- Studied accounts joined to all their instalments, payments and summarised device use.
WITH instalments AS MATERIALIZED (
    SELECT a.customer_id, a.account_id, c.* EXCLUDE (customer_id, account_id)
    FROM $latest_account_any_region a
    LEFT JOIN (SELECT *, date_trunc('month', expected_date)::DATE AS month FROM credit_history) c
        ON c.customer_id = a.customer_id AND c.account_id = a.account_id
)
SELECT DISTINCT
       c.customer_id, c.account_id, c.month, nullif(c.country, '') AS country,
       nullif(c.account_type, '') AS account_type,
       nullif(c.installment_type, '') AS installment_type, c.expected_date,
       c.expected_amount::DOUBLE AS expected_amount,
       c.final_amount_paid::DOUBLE AS final_amount_paid,
       c.final_paid_date, c.amount_due::DOUBLE AS amount_due, c.days_late,
       c.total_balance::DOUBLE AS total_balance,
       p.total_payment_count, p.total_payment_amount::DOUBLE AS total_payment_amount,
       t.mean_energy, t.inactive_days
FROM instalments c
LEFT JOIN $telemetry_summary t
    ON t.customer_id = c.customer_id AND t.account_id = c.account_id
   AND t.device_timestamp_month = c.month
LEFT JOIN monthly_payments p
    ON p.customer_id = c.customer_id AND p.payment_month = c.month AND p.country = 'kenya'
