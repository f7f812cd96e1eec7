-- Usable final predictions, with whether anything due in their month went PAR30.
SELECT p.customer_id, p.prediction_month, p.par30_probability, p.risk_segment,
       max((c.days_late >= 30 IS TRUE)::INT) AS par30_next_month
FROM $final_predictions p
JOIN credit_history c ON c.customer_id = p.customer_id
 AND date_trunc('month', c.expected_date) = date_trunc('month', p.prediction_month)
WHERE p.risk_segment IS NOT NULL
GROUP BY ALL
