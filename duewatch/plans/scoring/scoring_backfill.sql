-- Each eligible customer's second-last scored row under each of six cutoffs.
SELECT customer_id, (cutoff + INTERVAL 1 MONTH)::DATE AS prediction_month, month AS feature_month,
       par30_probability, risk_segment
FROM $saved_model_scores s
JOIN $batch_accounts a USING (customer_id)
JOIN generate_series(DATE '2025-10-01', $as_of, INTERVAL 1 MONTH) runs(cutoff) ON month <= cutoff
QUALIFY row_number() OVER (PARTITION BY customer_id, cutoff ORDER BY row_no DESC) = 2
