-- Each eligible customer's last history row and next due date.
SELECT customer_id, f.account_id, a.current_account_status, f.month,
       d.expected_date AS next_due_date, $features
FROM $trailing_features f
JOIN $batch_accounts a USING (customer_id)
LEFT JOIN $next_due_date d USING (customer_id)
WHERE f.row_no = f.history_length
