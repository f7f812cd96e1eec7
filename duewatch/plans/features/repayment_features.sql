-- The 13 features and the label on every history row.
SELECT customer_id, row_no, account_id, month, $features, par30_next_month
FROM $trailing_features
