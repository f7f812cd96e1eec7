-- Moves between segments from one predicted month to the next.
WITH usable AS (SELECT * FROM $final_predictions WHERE risk_segment IS NOT NULL)
SELECT n.prediction_month, coalesce(b.risk_segment, 'Unscored') AS from_segment,
       n.risk_segment AS to_segment, count(*) AS customers
FROM usable n
LEFT JOIN usable b
    ON b.customer_id = n.customer_id AND b.prediction_month = n.prediction_month - INTERVAL 1 MONTH
GROUP BY ALL
