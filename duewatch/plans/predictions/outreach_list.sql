-- Customers whose most recent segment is Medium or High.
SELECT customer_id, phone_number, prediction_month, expected_date, par30_probability,
       risk_segment, $action AS action
FROM $current_predictions p
LEFT JOIN $latest_account a USING (customer_id)
WHERE risk_segment IN ('Medium', 'High')
