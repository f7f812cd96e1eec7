-- The reporting table after publishing the as-of month.
SELECT customer_id, account_type, current_account_status, prediction_month, expected_date,
       if(risk_segment IS NULL, NULL, par30_probability) AS par30_probability, risk_segment
FROM $final_predictions
WHERE prediction_month = $as_of
