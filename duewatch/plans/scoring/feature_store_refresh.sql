-- The content of the feature store.
SELECT customer_id, account_id, month, $features
FROM $batch_rows
