-- Each eligible customer's last labelled history row.
SELECT f.*, a.phone_number, a.current_account_status
FROM $trailing_features f
JOIN $batch_accounts a USING (customer_id)
WHERE f.row_no = f.history_length - 1
