-- Each customer's most recent segment.
SELECT customer_id, prediction_month, risk_segment
FROM $current_predictions
