-- All cases of the customers who were rated Low for January 2026 and defaulted.
WITH cases AS (SELECT * FROM $scored_outcomes)
SELECT customer_id, prediction_month, par30_probability, risk_segment, par30_next_month
FROM cases
WHERE customer_id IN (SELECT customer_id FROM cases
                      WHERE date_trunc('month', prediction_month) = DATE '2026-01-01'
                        AND risk_segment = 'Low' AND par30_next_month = 1)
