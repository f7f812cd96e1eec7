-- The labelled predictions of the train, validation and test periods.
SELECT customer_id, prediction_month,
       CASE WHEN prediction_month < DATE '2025-10-01' THEN 'train'
            WHEN prediction_month < DATE '2026-01-01' THEN 'validation' ELSE 'test' END AS dataset,
       par30_probability, risk_segment, (par30_probability >= 0.6)::INT AS predicted_class,
       par30_next_month
FROM $labelled_predictions
WHERE prediction_month BETWEEN DATE '2023-02-01' AND DATE '2026-03-31'
