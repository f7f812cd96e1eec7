-- The hundred highest usable scores of each predicted month.
SELECT prediction_month,
       (row_number() OVER (PARTITION BY prediction_month
                           ORDER BY par30_probability DESC, customer_id))::INT AS risk_rank,
       customer_id, expected_date, par30_probability
FROM $final_predictions
WHERE risk_segment IS NOT NULL
QUALIFY risk_rank <= 100
