-- Requested customers' last history row, scored and banded at 0.2 and 0.5.
-- set rows_to_score = $customer_history_export
-- set instalments = (SELECT * FROM credit_history WHERE country = 'kenya')
SELECT customer_id, ($as_of + INTERVAL 1 MONTH)::DATE AS prediction_month, d.expected_date,
       par30_probability,
       CASE WHEN par30_probability < 0.2 THEN 'Low' WHEN par30_probability < 0.5 THEN 'Medium'
            ELSE 'High' END AS risk_segment,
       $features
FROM $scored_history s
LEFT JOIN $next_due_date d USING (customer_id)
QUALIFY row_no = max(row_no) OVER (PARTITION BY customer_id)
