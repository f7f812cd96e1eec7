-- The last run's row for each customer and predicted month.
SELECT *, $segment AS risk_segment
FROM score_archive
QUALIFY row_number() OVER (PARTITION BY customer_id, prediction_month ORDER BY created_at DESC) = 1
