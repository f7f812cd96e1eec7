-- The saved model's score on every history row.
SELECT customer_id, row_no, month, margin, par30_probability, risk_segment
FROM $scored_history
