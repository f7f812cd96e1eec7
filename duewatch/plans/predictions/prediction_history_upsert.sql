-- The prediction history once all runs are merged.
SELECT customer_id, prediction_month, account_type, current_account_status, expected_date,
       if(isnan(par30_probability), NULL, par30_probability) AS par30_probability, created_at
FROM $final_predictions
