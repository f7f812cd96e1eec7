-- Each case's risk decile.
SELECT customer_id, prediction_month, dataset, par30_probability, risk_decile
FROM $cases_in_deciles
