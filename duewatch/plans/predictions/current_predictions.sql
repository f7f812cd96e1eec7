-- Each customer's final prediction for their latest month.
SELECT *
FROM $final_predictions
QUALIFY prediction_month = max(prediction_month) OVER (PARTITION BY customer_id)
