-- The monthly batch's whole predictions beside the features that they rest on.
SELECT p.*, account_id, month AS feature_month, $features
FROM $monthly_scoring_batch p
JOIN $feature_store_refresh f USING (customer_id)
