-- Instalments added up per customer and month.
SELECT customer_id, date_trunc('month', expected_date)::DATE AS month,
       coalesce(sum(c.expected_amount), 0)::DOUBLE AS expected_amount,
       coalesce(sum(c.final_amount_paid), 0)::DOUBLE AS final_amount_paid,
       coalesce(sum(c.total_balance), 0)::DOUBLE AS total_balance,
       median(days_late::DOUBLE) AS median_days_late,
       if(sum(c.total_balance) > 0, 'Yes', 'No') AS late_payment
FROM credit_history c
WHERE customer_id IS NOT NULL AND expected_date IS NOT NULL
GROUP BY customer_id, month
