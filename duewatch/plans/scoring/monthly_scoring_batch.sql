-- The content of the prediction store.
-- set rows_to_score = $batch_rows
SELECT customer_id, phone_number, account_type, current_account_status,
       ($as_of + INTERVAL 1 MONTH)::DATE AS prediction_month, d.expected_date,
       par30_probability, risk_segment, $action AS action
FROM $scored_history s
LEFT JOIN $next_due_date d USING (customer_id)
