-- Each customer's first due date in the predicted month.
-- set instalments = credit_history
SELECT customer_id, ($as_of + INTERVAL 1 MONTH)::DATE AS prediction_month,
       min(expected_date) AS expected_date
FROM $instalments
WHERE customer_id IS NOT NULL AND date_trunc('month', expected_date) = $as_of + INTERVAL 1 MONTH
GROUP BY customer_id
