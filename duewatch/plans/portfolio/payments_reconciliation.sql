-- Customer-months in which the ledger and the last reported total disagree.
WITH ledger AS (
    SELECT customer_id, date_trunc('month', paid_date)::DATE AS month, sum(amount_paid) AS amount
    FROM (SELECT DISTINCT * FROM instalment_payments) JOIN instalment_schedules USING (schedule_id)
    WHERE customer_id IS NOT NULL AND paid_date IS NOT NULL AND amount_paid IS NOT NULL
    GROUP BY ALL
), reported AS (
    SELECT customer_id, payment_month AS month, total_payment_amount AS amount
    FROM monthly_payments
    WHERE customer_id IS NOT NULL AND payment_month IS NOT NULL AND amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, payment_month
                               ORDER BY sync_timestamp DESC NULLS LAST, amount DESC) = 1
)
SELECT customer_id, month, l.amount::DOUBLE AS ledger_amount, r.amount::DOUBLE AS reported_amount,
       (coalesce(r.amount, 0) - coalesce(l.amount, 0))::DOUBLE AS difference
FROM ledger l FULL JOIN reported r USING (customer_id, month)
WHERE l.amount IS NULL OR r.amount IS NULL OR abs(r.amount - l.amount) >= 0.01
