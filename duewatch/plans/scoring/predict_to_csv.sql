-- Customers in good standing, scored on their last history row.
-- set undefined_ratio = NULL
-- set rows_to_score = (SELECT * FROM $trailing_features WHERE row_no = history_length)
SELECT customer_id, ($as_of + INTERVAL 1 MONTH)::DATE AS prediction_month, d.expected_date,
       a.account_type, a.current_account_status, par30_probability, risk_segment
FROM $scored_history s
JOIN $latest_account a USING (customer_id)
LEFT JOIN $next_due_date d USING (customer_id)
WHERE a.account_type = 'PAYG' AND a.current_account_status IN ('Advance', 'Current')
